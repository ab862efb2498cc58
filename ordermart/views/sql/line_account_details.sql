WITH unbilled AS (
    SELECT order_line_id, service_instance_id, portfolio_id
    FROM $undeleted_lines LEFT JOIN $live_holdings USING (portfolio_product_id)
)
SELECT * EXCLUDE (service_instance_id, portfolio_id) FROM $lines_with_accounts
