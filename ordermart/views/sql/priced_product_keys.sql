SELECT DISTINCT order_line_id, base.product_sk AS held_product_sk, enriched.product_sk
FROM $base_lines base JOIN $enriched_lines enriched USING (order_line_id, rownum2)
