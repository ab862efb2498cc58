SELECT DISTINCT order_line_id, line.billing_account_id, line.account_number AS old_account_number,
       new_account_number, order_id, portfolio_id,
       household.account_number IS DISTINCT FROM new_account_number AS other_portfolio
FROM $billed_lines line
JOIN (SELECT order_id, unnest(repair_numbers) AS new_account_number FROM $conflicted_orders) USING (order_id)
LEFT JOIN $household_accounts household USING (portfolio_id)
WHERE line.account_number IS DISTINCT FROM new_account_number
