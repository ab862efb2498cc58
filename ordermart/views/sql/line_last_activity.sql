SELECT order_line_id, coalesce(status_changed, created, loaded_at) AS last_activity FROM order_line
