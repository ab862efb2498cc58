SELECT portfolio_product_id, order_line_id, portfolio_id, holding.logically_deleted AS holding_deleted
FROM order_line LEFT JOIN portfolio_product holding USING (portfolio_product_id)
