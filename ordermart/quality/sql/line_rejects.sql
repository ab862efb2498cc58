SELECT DISTINCT order_line_id, order_id,
       CASE WHEN (created::DATE IN $quarter_days) IS NOT TRUE THEN 'window'
            WHEN logically_deleted IS DISTINCT FROM 0 THEN 'deleted'
            WHEN (upper(line_type) IN ('DISCOUNT', 'DISCOUNTAMEND', 'PPVADD')) IS NOT FALSE THEN 'line_type'
            WHEN (upper(status_code) <> 'CNCLED' OR status_changed > created) IS NOT TRUE THEN 'cancelled'
            WHEN (upper(action_code) = 'MO') IS NOT FALSE THEN 'action'
            WHEN holding.portfolio_product_id IS NULL THEN 'portfolio_product'
            WHEN action_map.action_code IS NULL THEN 'unmapped'
            WHEN (catalogue_id IN (SELECT catalogue_id FROM product_dim)) IS NOT TRUE THEN 'no_product'
            WHEN (catalogue_id IN (SELECT catalogue_id FROM $saleable_products)) IS NOT TRUE THEN 'product_type'
            ELSE 'ignored' END AS reason
FROM order_line
LEFT JOIN $live_holdings holding USING (portfolio_product_id)
LEFT JOIN action_map USING (action_code, sale_type)
WHERE order_line_id NOT IN (SELECT order_line_id FROM $base_lines)
