WITH restated AS (
    WITH portfolio_product AS (FROM portfolio_product_next),
         service_instance AS (FROM service_instance_next),
         billing_account AS (FROM billing_account_next)
    FROM $repaired_lines
)
SELECT restated.*, coalesce(touched, false) AS restaged
FROM restated
LEFT JOIN $orders_touched_by_snapshots orders ON orders.order_id IS NOT DISTINCT FROM restated.order_id
