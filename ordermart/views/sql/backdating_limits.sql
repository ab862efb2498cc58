SELECT order_line_id, created, created::DATE::TIMESTAMP AS day_start FROM order_line
