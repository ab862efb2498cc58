SELECT portfolio_product_id, unit_created, price_unit_id, cat_prod_id FROM $stream_current_unit
