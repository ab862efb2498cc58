WITH checked(key_name, key_values) AS (
    SELECT 'order_line.order_line_id', list(order_line_id::VARCHAR) FROM order_line
    UNION ALL SELECT 'portfolio_product.portfolio_product_id', list(portfolio_product_id::VARCHAR) FROM portfolio_product
    UNION ALL SELECT 'price_unit.price_unit_id', list(price_unit_id::VARCHAR) FROM price_unit
    UNION ALL SELECT 'subscriptions.subscription_id', list(subscription_id::VARCHAR) FROM subscriptions
    UNION ALL SELECT 'service_instance.service_instance_id', list(service_instance_id) FROM service_instance
    UNION ALL SELECT 'product_dim.catalogue_id', list(catalogue_id) FROM product_dim
    UNION ALL SELECT 'billing_account.service_instance_id', list(service_instance_id) FROM billing_account
    UNION ALL SELECT 'billing_account.account_number', list(account_number) FROM billing_account
    UNION ALL SELECT 'line_detail.fulfilmentitemid', list(fulfilmentitemid::VARCHAR) FROM line_detail WHERE detail_kind = 'TELEPHONY'
    UNION ALL SELECT 'customer_account.account_number', list(account_number) FROM customer_account WHERE office = 'FRONT'
), counted AS (
    SELECT key_name, coalesce(key_values, []) AS key_values,
           coalesce(map_values(list_histogram(key_values)), []) AS counts
    FROM checked
)
SELECT key_name, len(key_values) AS row_count, row_count - list_count(key_values) AS null_rows,
       len(counts) AS distinct_keys, len([n FOR n IN counts IF n > 1]) AS repeated_keys,
       coalesce(list_max(counts), 0)::BIGINT AS max_key_rows, null_rows + repeated_keys = 0 AS passed
FROM counted
