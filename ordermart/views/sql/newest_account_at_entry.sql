WITH openings AS (
    SELECT portfolio_id, created AS account_created, max(billing_account_id) AS billing_account_id
    FROM $live_accounts
    GROUP BY ALL
)
SELECT order_line_id, holding.portfolio_id, created, billing_account_id, account_created
FROM $undeleted_lines
LEFT JOIN $live_holdings holding USING (portfolio_product_id)
ASOF LEFT JOIN openings ON openings.portfolio_id = holding.portfolio_id AND account_created <= created
