WITH pointers(reference_name, target, key_value) AS (
    SELECT 'order_line.portfolio_product_id', 'holding', portfolio_product_id::VARCHAR FROM order_line
    UNION ALL SELECT 'portfolio_product.subscription_id', 'subscription', subscription_id::VARCHAR FROM portfolio_product
    UNION ALL SELECT 'portfolio_product.catalogue_id', 'product', catalogue_id FROM portfolio_product
    UNION ALL SELECT 'price_unit_link.price_unit_id', 'unit', price_unit_id::VARCHAR FROM price_unit_link
    UNION ALL SELECT 'order_line.service_instance_id', 'service', nullif(service_instance_id, 'NULL') FROM order_line
    UNION ALL SELECT 'billing_account.service_instance_id', 'service', nullif(service_instance_id, 'NULL') FROM billing_account
    UNION ALL SELECT 'service_instance.parent_id', 'service', nullif(parent_id, 'NULL') FROM service_instance
), targets(target, key_value, flag) AS (
    SELECT 'holding', portfolio_product_id::VARCHAR, logically_deleted FROM portfolio_product
    UNION ALL SELECT 'subscription', subscription_id::VARCHAR, logically_deleted FROM subscriptions
    UNION ALL SELECT 'product', catalogue_id, 0 FROM product_dim
    UNION ALL SELECT 'unit', price_unit_id::VARCHAR, 0 FROM price_unit
    UNION ALL SELECT 'service', service_instance_id, logically_deleted FROM service_instance
)
SELECT reference_name, key_value, if(targets.target IS NULL, 'missing', 'deleted') AS problem,
       count(*) AS row_count
FROM pointers LEFT JOIN targets USING (target, key_value)
WHERE key_value IS NOT NULL AND flag IS DISTINCT FROM 0
GROUP BY ALL
