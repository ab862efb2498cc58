SELECT portfolio_product_id, max(price_unit_id) AS price_unit_id,
       row_number() OVER history AS version_no, unit_created AS valid_from,
       lead(unit_created) OVER history AS valid_to, arg_max(cat_prod_id, price_unit_id) AS cat_prod_id
FROM $held_units
GROUP BY portfolio_product_id, unit_created
WINDOW history AS (PARTITION BY portfolio_product_id ORDER BY unit_created)
