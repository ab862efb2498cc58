SELECT order_line_id, service_instance_id, billing_service_id, coalesce(hops, 0) AS hops
FROM order_line LEFT JOIN $billing_services USING (service_instance_id)
