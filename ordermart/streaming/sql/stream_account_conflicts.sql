WITH yields AS (
    SELECT order_id, loaded_at, coalesce(service_number, portfolio_number) AS account_number,
           count(DISTINCT account_number) OVER (PARTITION BY order_id ORDER BY loaded_at) AS known
    FROM $line_account_pairs
    WHERE order_id IS NOT NULL
)
SELECT order_id, list_sort(list_distinct(list(account_number))) AS account_numbers,
       min(loaded_at) FILTER (known > 1) AS conflict_at
FROM yields
GROUP BY order_id
HAVING max(known) > 1
