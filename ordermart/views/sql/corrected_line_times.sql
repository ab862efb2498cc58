SELECT order_line_id, created,
       if(effective_date::DATE < created::DATE, effective_date, created) AS olp_created_dt,
       (olp_created_dt IS DISTINCT FROM created)::BIGINT AS systemfix_flag
FROM order_line
