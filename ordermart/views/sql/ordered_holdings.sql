SELECT * FROM $live_holdings SEMI JOIN $live_lines USING (portfolio_product_id)
