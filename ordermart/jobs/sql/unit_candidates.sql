SELECT order_line_id, price_unit_id AS id, unit_created AS created, cat_prod_id
FROM $base_lines JOIN $held_units USING (portfolio_product_id)
WHERE epoch_us(unit_created) - epoch_us(olp_created_dt) <= 3000000
