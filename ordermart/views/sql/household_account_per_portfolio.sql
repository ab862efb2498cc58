SELECT portfolio_id, billing_account_id, account_number FROM $household_accounts
