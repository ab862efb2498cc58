SELECT line_count, count(*) AS order_count
FROM (SELECT count(*) AS line_count FROM $live_lines WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY line_count
