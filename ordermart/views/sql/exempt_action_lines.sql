SELECT order_line_id, action_code FROM order_line WHERE action_code IN ('INDIRECT', 'VISITEXIST', 'UK')
