SELECT order_id, list_sort(list_distinct(list(line.account_number))) AS account_numbers,
       count(DISTINCT order_line_id) AS line_count, count(DISTINCT portfolio_id) AS portfolio_count,
       list_sort(list_distinct(list(household.account_number))) AS repair_numbers,
       CASE len(repair_numbers) WHEN 0 THEN 'unresolved' WHEN 1 THEN 'repaired' ELSE 'multiplied' END AS outcome
FROM $billed_lines line LEFT JOIN $household_accounts household USING (portfolio_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING len(account_numbers) > 1
