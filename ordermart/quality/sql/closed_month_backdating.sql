SELECT date_trunc('month', ol_created)::DATE AS entry_month,
       date_trunc('month', olp_created_dt)::DATE AS sale_month,
       coalesce(upper(bol_action_type), '?') AS action_type,
       count(DISTINCT order_line_id) AS line_count, count(DISTINCT order_id) AS order_count
FROM $base_lines
WHERE olp_created_dt < date_trunc('month', ol_created)
GROUP BY ALL
