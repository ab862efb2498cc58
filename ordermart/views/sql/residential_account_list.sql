SELECT billing_account_id, account_number, portfolio_id FROM $residential_accounts
