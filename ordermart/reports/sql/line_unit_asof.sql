SELECT DISTINCT ON (order_line_id) order_line_id, price_unit_id, unit_created, cat_prod_id,
       count(price_unit_id) OVER (PARTITION BY order_line_id) AS candidate_count
FROM (SELECT DISTINCT * FROM order_line) line
LEFT JOIN (SELECT DISTINCT * FROM $held_units) unit
    ON unit.portfolio_product_id = line.portfolio_product_id
   AND unit_created <= created + INTERVAL 3 SECOND
ORDER BY order_line_id, unit_created DESC, price_unit_id DESC
