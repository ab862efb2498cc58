SELECT order_line_id, subscription_id, line.created AS line_created, technology_code,
       epoch_us(opened.created) - epoch_us(line.created) AS gap_micros
FROM $live_lines line
JOIN $live_holdings USING (portfolio_product_id)
JOIN subscriptions opened USING (subscription_id)
WHERE opened.logically_deleted = 0 AND abs(gap_micros) <= 3000000
  AND action_code NOT IN ('INDIRECT', 'VISITEXIST', 'UK')
