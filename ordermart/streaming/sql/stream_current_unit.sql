SELECT DISTINCT ON (portfolio_product_id) *, count(*) OVER (PARTITION BY portfolio_product_id) AS unit_count
FROM (SELECT DISTINCT * FROM $held_units)
ORDER BY portfolio_product_id, unit_created DESC, price_unit_id DESC
