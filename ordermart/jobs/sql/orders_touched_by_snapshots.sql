-- The orders with a line that relies on a holding, service or account that the next snapshots change.
WITH holdings AS (
    (FROM portfolio_product EXCEPT FROM portfolio_product_next)
    UNION (FROM portfolio_product_next EXCEPT FROM portfolio_product)
), services AS (
    (FROM service_instance EXCEPT FROM service_instance_next)
    UNION (FROM service_instance_next EXCEPT FROM service_instance)
), accounts AS (
    (FROM billing_account EXCEPT FROM billing_account_next)
    UNION (FROM billing_account_next EXCEPT FROM billing_account)
)
SELECT DISTINCT order_id, true AS touched
FROM $quarter_lines
LEFT JOIN $live_holdings USING (portfolio_product_id)
LEFT JOIN (FROM service_instance WHERE logically_deleted = 0) USING (service_instance_id)
LEFT JOIN $billing_services USING (service_instance_id)
WHERE portfolio_product_id IN (SELECT portfolio_product_id FROM holdings)
   OR service_instance_id IN (SELECT service_instance_id FROM services)
   OR parent_id IN (SELECT service_instance_id FROM services)
   OR nullif(billing_service_id, 'NULL') IN (SELECT service_instance_id FROM accounts)
   OR portfolio_id IN (SELECT portfolio_id FROM accounts)
