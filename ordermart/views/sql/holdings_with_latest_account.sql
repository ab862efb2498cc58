SELECT portfolio_id, portfolio_product_id, billing_account_id, account_number
FROM $live_holdings LEFT JOIN $portfolio_accounts USING (portfolio_id)
