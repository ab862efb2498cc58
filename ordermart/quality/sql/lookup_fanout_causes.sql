WITH lookup_rows(lookup, key_value) AS (
    SELECT 'product', catalogue_id FROM $saleable_products
    UNION ALL SELECT 'slot', upper(code_value) FROM code_lookup WHERE applies_to = 'PRODUCT_SLOT'
    UNION ALL SELECT 'telephony', fulfilmentitemid::VARCHAR FROM line_detail
              WHERE detail_kind = 'TELEPHONY' AND logically_deleted = 0
    UNION ALL SELECT 'service_account', nullif(service_instance_id, 'NULL') FROM $live_accounts
    UNION ALL SELECT 'currency', currency_code FROM $currencies
), used AS (
    SELECT order_line_id,
           unnest(['product', 'product', 'slot', 'telephony', 'service_account', 'currency', 'currency']) AS lookup,
           unnest([catalogue_id, cat_prod_id, upper(cat_prod_type_desc), fulfilmentitemid::VARCHAR,
                   billing_service_id, own.currency_code, latest.currency_code]) AS key_value
    FROM $base_lines line
    JOIN portfolio_product USING (portfolio_product_id)
    LEFT JOIN $latest_unit USING (order_line_id)
    LEFT JOIN $billing_services USING (service_instance_id)
    LEFT JOIN $live_accounts own ON own.service_instance_id = nullif(billing_service_id, 'NULL')
    LEFT JOIN $portfolio_accounts latest ON latest.portfolio_id = line.portfolio_id
)
SELECT lookup, key_value, matches, count(DISTINCT order_line_id) AS line_count
FROM (SELECT *, count(key_value) AS matches FROM lookup_rows GROUP BY ALL)
LEFT JOIN used USING (lookup, key_value)
WHERE matches > 1
GROUP BY ALL
