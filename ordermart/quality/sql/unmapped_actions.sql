SELECT action_code, sale_type, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       min(created) AS first_seen, max(created) AS last_seen,
       EXISTS (FROM action_map known
               WHERE upper(trim(known.action_code, ' ')) = upper(trim(line.action_code, ' '))
                 AND upper(trim(known.sale_type, ' ')) = upper(trim(line.sale_type, ' '))) AS spelling_only
FROM (FROM $live_lines ANTI JOIN action_map USING (action_code, sale_type)) line
GROUP BY action_code, sale_type
