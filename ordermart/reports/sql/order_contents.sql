SELECT DISTINCT order_id, catalogue_id
FROM $live_lines JOIN $live_holdings USING (portfolio_product_id)
WHERE order_id IS NOT NULL AND catalogue_id IS NOT NULL
