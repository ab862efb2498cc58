-- Each live line with each account of its billing service, and with its portfolio's account.
SELECT order_line_id, order_id, loaded_at,
       by_service.billing_account_id AS service_account_id, by_service.account_number AS service_number,
       by_portfolio.billing_account_id AS portfolio_account_id, by_portfolio.account_number AS portfolio_number
FROM $live_lines
LEFT JOIN $live_holdings holding USING (portfolio_product_id)
LEFT JOIN $billing_services USING (service_instance_id)
LEFT JOIN $live_accounts by_service ON by_service.service_instance_id = nullif(billing_service_id, 'NULL')
LEFT JOIN $portfolio_accounts by_portfolio ON by_portfolio.portfolio_id = holding.portfolio_id
