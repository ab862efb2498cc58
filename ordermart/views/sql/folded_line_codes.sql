SELECT order_line_id, upper(line_type) AS line_type, upper(status_code) AS status_code,
       upper(action_code) AS action_code
FROM order_line
