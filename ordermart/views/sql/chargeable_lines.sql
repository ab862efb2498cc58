SELECT order_line_id, line_type
FROM order_line
WHERE upper(line_type) NOT IN ('DISCOUNT', 'DISCOUNTAMEND', 'PPVADD')
