SELECT base.product_sk AS old_product_sk, enriched.product_sk AS new_product_sk,
       base.cat_prod_type_desc AS old_type, product_type AS new_type,
       upper(base.cat_prod_type_desc) <> upper(product_type) AS type_changed,
       count(DISTINCT order_line_id) AS line_count, count(DISTINCT base.order_id) AS order_count
FROM $base_lines base
JOIN $enriched_lines enriched USING (order_line_id, rownum2)
JOIN product_dim ON product_dim.product_sk = enriched.product_sk
WHERE base.product_sk <> enriched.product_sk
GROUP BY ALL
