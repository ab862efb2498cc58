WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY catalogue_id) AS orders FROM $order_contents
)
SELECT a.catalogue_id AS product_a, b.catalogue_id AS product_b, a.orders AS orders_a,
       b.orders AS orders_b, count(*) AS orders_both, count(*) / a.orders AS confidence_ab,
       count(*) / b.orders AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.orders * b.orders) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.catalogue_id < b.catalogue_id
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 5
