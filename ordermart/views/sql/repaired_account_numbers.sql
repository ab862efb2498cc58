SELECT DISTINCT order_line_id, account_number AS billed_number,
       coalesce(repair_number, account_number) AS account_number
FROM $billed_lines
LEFT JOIN (SELECT order_id, unnest(repair_numbers) AS repair_number FROM $conflicted_orders) USING (order_id)
