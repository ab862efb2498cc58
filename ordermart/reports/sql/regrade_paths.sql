WITH stays AS (
    SELECT * FROM $unit_validity_periods
    QUALIFY cat_prod_id IS DISTINCT FROM lag(cat_prod_id) OVER (PARTITION BY portfolio_product_id ORDER BY version_no)
), moves AS (
    SELECT portfolio_product_id, cat_prod_id AS from_product, lead(cat_prod_id) OVER onward AS to_product,
           (epoch_us(lead(valid_from) OVER onward) - epoch_us(valid_from)) / 86400e6 AS stay_days
    FROM stays
    WINDOW onward AS (PARTITION BY portfolio_product_id ORDER BY version_no)
)
SELECT from_product, to_product, count(*) AS move_count,
       count(DISTINCT portfolio_product_id) AS holding_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS move_share,
       avg(stay_days) AS mean_stay_days
FROM moves
WHERE to_product IS NOT NULL
GROUP BY from_product, to_product
