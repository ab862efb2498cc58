SELECT service.*, count(billing_account_id) AS account_count
FROM $billing_services service
LEFT JOIN $live_accounts account ON account.service_instance_id = nullif(billing_service_id, 'NULL')
GROUP BY ALL
