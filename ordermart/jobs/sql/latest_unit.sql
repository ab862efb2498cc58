SELECT order_line_id, last(cat_prod_id ORDER BY created, id) AS cat_prod_id
FROM $unit_candidates
GROUP BY order_line_id
