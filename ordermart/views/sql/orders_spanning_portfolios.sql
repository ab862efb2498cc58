SELECT order_id
FROM $order_portfolios
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(portfolio_id) > 1
