WITH RECURSIVE contents AS MATERIALIZED $order_contents, total AS (
    SELECT count(DISTINCT order_id) AS n FROM contents
), singles AS MATERIALIZED (
    SELECT catalogue_id, list(order_id) AS orders FROM contents
    GROUP BY catalogue_id
    HAVING count(*) >= (SELECT greatest(5, n / 400) FROM total)
), grown AS (
    SELECT [catalogue_id] AS products, orders FROM singles
    UNION ALL
    SELECT products || [catalogue_id], list_intersect(grown.orders, singles.orders) AS shared
    FROM grown JOIN singles ON catalogue_id > products[-1]
    WHERE len(shared) >= (SELECT greatest(5, n / 400) FROM total)
), contained AS (
    SELECT DISTINCT [product FOR product IN products IF product <> dropped] AS products, true AS found
    FROM (SELECT products, unnest(products) AS dropped FROM grown)
)
SELECT products, len(products) AS set_size, len(orders) AS order_count,
       len(orders) / (SELECT n FROM total) AS support, found IS NULL AS is_maximal
FROM grown LEFT JOIN contained USING (products)
WHERE len(products) > 1
