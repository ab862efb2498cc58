SELECT front_src_system_id AS record_id, account_category
FROM customer_account
WHERE office = 'BACK' AND account_category ILIKE 'residential'
