SELECT order_line_id, action_type
FROM order_line LEFT JOIN action_map USING (action_code, sale_type)
WHERE upper(action_type) IS DISTINCT FROM 'IGNORE'
