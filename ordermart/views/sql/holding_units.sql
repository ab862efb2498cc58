SELECT portfolio_product_id, catalogue_id, price_unit_id, cat_prod_id
FROM $live_holdings JOIN $held_units USING (portfolio_product_id)
