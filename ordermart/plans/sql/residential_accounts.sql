SELECT *
FROM $live_accounts
WHERE account_number IN (
    SELECT account_number FROM customer_account
    WHERE office = 'FRONT' AND src_system_id IN (
        SELECT front_src_system_id FROM customer_account
        WHERE office = 'BACK' AND upper(account_category) = 'RESIDENTIAL'))
