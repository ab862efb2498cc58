SELECT order_id, count(DISTINCT account_number) AS account_count FROM $billed_lines GROUP BY order_id
