SELECT order_line_id, price_unit_id, unit_created
FROM order_line JOIN $held_units USING (portfolio_product_id)
WHERE epoch_us(unit_created) - epoch_us(created) <= 3000000
