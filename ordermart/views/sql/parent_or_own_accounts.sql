SELECT service.service_instance_id, parent_id, billing_account_id
FROM service_instance service
LEFT JOIN $accounts_with_service ON billing_service_id = coalesce(parent_id, service.service_instance_id)
WHERE logically_deleted = 0
