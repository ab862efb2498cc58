SELECT order_line_id, order_id, bol_action_type, agent_id, product_sk, ol_created,
       max(ol_created) OVER same_action AS last_created,
       count(DISTINCT order_line_id) OVER same_action AS line_count,
       count(DISTINCT agent_id) OVER same_action AS agent_count
FROM $base_lines
WINDOW same_action AS (PARTITION BY order_id, bol_action_type)
QUALIFY rownum2 = 1
