WITH orders AS (
    SELECT portfolio_id, order_id, min(created) AS ordered_at, count(*) AS line_count
    FROM $live_lines JOIN $live_holdings USING (portfolio_product_id)
    WHERE portfolio_id IS NOT NULL AND order_id IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER in_sequence AS order_no, lag(order_id) OVER in_sequence AS previous_order_id,
       count(*) OVER (PARTITION BY portfolio_id ORDER BY ordered_at
                      RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS recent_orders
FROM orders
WINDOW in_sequence AS (PARTITION BY portfolio_id ORDER BY ordered_at, order_id)
