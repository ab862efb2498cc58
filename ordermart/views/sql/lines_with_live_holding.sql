SELECT order_line_id, portfolio_product_id, portfolio_id, catalogue_id
FROM $undeleted_lines JOIN $live_holdings USING (portfolio_product_id)
