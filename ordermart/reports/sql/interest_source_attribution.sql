WITH lines AS (
    SELECT order_line_id, portfolio_id, created, nullif(interest_source, '') AS source
    FROM $live_lines LEFT JOIN $live_holdings USING (portfolio_product_id)
), givers AS (
    SELECT portfolio_id, created, max(order_line_id) AS line_id, arg_max(source, order_line_id) AS source
    FROM lines
    WHERE source IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
), carried AS (
    SELECT order_line_id, givers.line_id, givers.source
    FROM lines ASOF JOIN givers ON givers.portfolio_id = lines.portfolio_id AND givers.created <= lines.created
    WHERE lines.source IS NULL AND epoch_us(lines.created) - epoch_us(givers.created) <= 30 * 86400000000
)
SELECT order_line_id, if(lines.source IS NULL, line_id, order_line_id) AS credited_line_id,
       coalesce(lines.source, carried.source) AS credited_source,
       CASE WHEN lines.source IS NOT NULL THEN 'own' WHEN line_id IS NOT NULL THEN 'carried' ELSE 'none' END AS basis
FROM lines LEFT JOIN carried USING (order_line_id)
