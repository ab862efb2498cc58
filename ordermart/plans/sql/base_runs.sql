-- Base lines of the relation run_lines: order lines with their rules and the run that each is in.
WITH sales AS (
    SELECT *, coalesce(effective_date::DATE < created::DATE, false) AS backdated
    FROM run_lines
    JOIN $live_holdings USING (portfolio_product_id)
    JOIN product_dim USING (catalogue_id)
    JOIN action_map USING (action_code, sale_type)
    WHERE logically_deleted = 0
      AND NOT list_contains(rules.excluded_line_types, upper(line_type))
      AND NOT list_contains(rules.excluded_actions, upper(action_code))
      AND NOT list_contains(rules.excluded_product_types, upper(product_type))
      AND (upper(status_code) <> 'CNCLED' OR status_changed > created)
      AND upper(action_type) IS DISTINCT FROM 'IGNORE'
), prioritised AS (
    SELECT *, row_number() OVER (PARTITION BY run, order_id, product_type, prod_desc
                                 ORDER BY priority NULLS FIRST, order_line_id, product_sk) AS rownum
    FROM sales
)
SELECT run, rules, order_id, order_line_id, portfolio_id, agent_id,
       if(backdated, effective_date, created) AS olp_created_dt, backdated::BIGINT AS systemfix_flag,
       salespeed, interest_source, subscription_id, prod_desc, product_sk,
       product_type AS cat_prod_type_desc, action_type AS bol_action_type,
       action_sale_type AS bol_action_sale_type, priority AS saletyperanking, rownum,
       row_number() OVER (PARTITION BY run, order_id, action_type
                          ORDER BY created, order_line_id, product_sk, rownum) AS rownum2,
       service_instance_id, retailproofofpurchaseid, fulfilmentitemid, action_code AS ol_action,
       created AS ol_created, bundle_id AS ol_bundle_id, portfolio_product_id
FROM prioritised
