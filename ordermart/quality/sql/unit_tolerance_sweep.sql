WITH trials AS (
    SELECT DISTINCT order_line_id, portfolio_product_id, olp_created_dt,
           unnest([0, 1, 3, 10, 60, 3600])::BIGINT AS tolerance_seconds
    FROM $base_lines
), picks AS (
    SELECT DISTINCT ON (order_line_id, tolerance_seconds)
           order_line_id, tolerance_seconds, price_unit_id, cat_prod_id
    FROM trials LEFT JOIN $held_units unit
        ON unit.portfolio_product_id = trials.portfolio_product_id
       AND unit_created <= olp_created_dt + to_seconds(tolerance_seconds)
    ORDER BY order_line_id, tolerance_seconds, unit_created DESC, price_unit_id DESC
)
SELECT pick.tolerance_seconds, count(pick.price_unit_id) AS matched_lines,
       count(*) - matched_lines AS unmatched_lines,
       count(*) FILTER (pick.price_unit_id IS DISTINCT FROM usual.price_unit_id) AS changed_units,
       count(*) FILTER (pick.cat_prod_id IS DISTINCT FROM usual.cat_prod_id) AS changed_products
FROM picks pick JOIN (FROM picks WHERE tolerance_seconds = 3) usual USING (order_line_id)
GROUP BY pick.tolerance_seconds
