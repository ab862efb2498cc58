SELECT DISTINCT order_id, portfolio_id FROM $live_lines JOIN $live_holdings USING (portfolio_product_id)
