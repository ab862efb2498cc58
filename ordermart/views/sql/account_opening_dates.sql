SELECT billing_account_id, created::DATE AS account_created_date FROM billing_account
