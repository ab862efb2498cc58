SELECT order_line_id, count(service_account_id) AS service_accounts,
       min(service_account_id) AS service_account_id, portfolio_account_id,
       CASE WHEN bool_or(service_account_id = portfolio_account_id) THEN 'agree'
            WHEN service_accounts > 0 THEN if(portfolio_account_id IS NULL, 'service_only', 'differ')
            ELSE if(portfolio_account_id IS NULL, 'none', 'portfolio_only') END AS outcome
FROM $line_account_pairs
GROUP BY order_line_id, portfolio_account_id
