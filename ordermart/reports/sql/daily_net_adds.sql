WITH lines AS (
    SELECT upper(cat_prod_type_desc) AS product_type, ol_created::DATE AS created_date,
           upper(bol_action_type) AS kind, order_line_id
    FROM $base_lines
), grid AS (
    SELECT product_type, unnest((SELECT list(day) FROM $quarter_days)) AS created_date
    FROM (SELECT DISTINCT product_type FROM lines)
), counted AS (
    SELECT product_type, created_date, count(DISTINCT order_line_id) FILTER (kind = 'SALE') AS gains,
           count(DISTINCT order_line_id) FILTER (kind = 'CHURN') AS losses, gains - losses AS net_adds
    FROM grid LEFT JOIN lines USING (product_type, created_date)
    GROUP BY product_type, created_date
)
SELECT *, (sum(net_adds) OVER by_day)::BIGINT AS running_net,
       avg(net_adds) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS mean_net_7d
FROM counted
WINDOW by_day AS (PARTITION BY product_type ORDER BY created_date)
