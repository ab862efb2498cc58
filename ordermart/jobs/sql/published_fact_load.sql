SELECT order_line_id, olp_created_dt::DATE AS sale_date, order_id, portfolio_id, account_number,
       product_sk, cat_prod_type_desc AS product_type, bol_action_type AS action_type,
       bol_action_sale_type AS sale_type, rpop_retailer_id AS retailer_id, bundle_id, agent_id,
       bol_add_sub_flag AS subscription_adds, systemfix_flag AS backdated_count,
       coalesce(if(order_id IS NULL, NULL, first_value(agent_id) OVER same_action), agent_id) AS credited_agent_id,
       (min(rownum) OVER same_line = 1)::BIGINT AS sale_count,
       (min(rownum2) OVER same_line = 1)::BIGINT AS action_count,
       count(*) OVER same_line AS staged_rows
FROM $repaired_lines
WINDOW same_line AS (PARTITION BY order_line_id),
       same_action AS (PARTITION BY order_id, bol_action_type ORDER BY rownum2)
QUALIFY row_number() OVER (same_line ORDER BY rownum, rownum2, account_number NULLS FIRST, product_sk) = 1
