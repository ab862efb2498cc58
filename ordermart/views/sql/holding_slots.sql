SELECT portfolio_product_id, product_type, code_desc AS slot
FROM $live_holdings
JOIN product_dim USING (catalogue_id)
LEFT JOIN code_lookup ON applies_to = 'PRODUCT_SLOT' AND upper(code_value) = upper(product_type)
