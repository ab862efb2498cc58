SELECT billing_account_id, service_instance_id AS billing_service_id
FROM $live_accounts
WHERE service_instance_id <> 'NULL'
