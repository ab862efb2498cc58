SELECT order_line_id, status_code, created, status_changed
FROM order_line
WHERE upper(status_code) <> 'CNCLED' OR status_changed > created
