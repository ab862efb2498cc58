WITH lines AS (
    SELECT DISTINCT *, created::DATE AS created_date, loaded_at::DATE - created::DATE AS delay
    FROM order_line
    WHERE created IS NOT NULL
), marked AS (
    SELECT *, count(DISTINCT delay > 1) OVER (PARTITION BY created_date, order_id) = 2 AS is_split
    FROM lines
)
SELECT created_date, count(*) AS line_count, count(*) FILTER (delay > 1) AS late_lines,
       count(DISTINCT order_id) FILTER (is_split) AS split_orders,
       max(delay) AS max_delay_days, max(loaded_at) AS complete_at
FROM marked
GROUP BY created_date
