SELECT order_line_id, action_type, action_sale_type, priority
FROM order_line JOIN action_map USING (action_code, sale_type)
WHERE upper(action_type) IS DISTINCT FROM 'IGNORE'
