SELECT order_id, order_line_id, count(*) OVER (PARTITION BY order_id) AS order_rows
FROM $base_lines
