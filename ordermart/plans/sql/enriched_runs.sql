-- Enriched lines of the relation run_lines.
WITH unit_history AS (
    SELECT portfolio_product_id, unit_created, arg_max(cat_prod_id, price_unit_id) AS catalogue_id
    FROM $held_units
    GROUP BY ALL
), priced AS (
    SELECT line.*, unit.catalogue_id
    FROM $base_runs line
    ASOF LEFT JOIN unit_history unit
        ON unit.portfolio_product_id = line.portfolio_product_id
       AND unit.unit_created <= line.olp_created_dt + to_seconds(line.rules.unit_grace_seconds)
), details AS (
    SELECT * FROM line_detail WHERE logically_deleted = 0
)
SELECT run, order_id, order_line_id, portfolio_id, agent_id, olp_created_dt, systemfix_flag,
       receipt.retailer_id AS rpop_retailer_id, salespeed, interest_source, technology_code,
       subscription_id, priced.prod_desc,
       coalesce(if(list_contains(rules.override_slots, slot.code_desc), product.product_sk, NULL),
                priced.product_sk) AS product_sk,
       cat_prod_type_desc, bol_action_type, bol_action_sale_type, saletyperanking, rownum, rownum2,
       service_instance_id, phone.order_type AS telephony_order_type,
       coalesce(abs(epoch_us(opened.created) - epoch_us(ol_created)) <= rules.subscription_tolerance_seconds * 1000000
                AND NOT list_contains(rules.exempt_actions, ol_action), false)::BIGINT AS bol_add_sub_flag,
       ol_bundle_id AS bundle_id
FROM priced
LEFT JOIN (FROM subscriptions WHERE logically_deleted = 0) opened USING (subscription_id)
LEFT JOIN product_dim product
       ON product.catalogue_id = priced.catalogue_id
      AND NOT list_contains(rules.excluded_product_types, upper(product.product_type))
LEFT JOIN (FROM details WHERE detail_kind = 'TELEPHONY') phone USING (fulfilmentitemid)
LEFT JOIN (FROM details WHERE detail_kind = 'RECEIPT') receipt
       ON receipt.detail_id = retailproofofpurchaseid
LEFT JOIN (FROM code_lookup WHERE applies_to = 'PRODUCT_SLOT') slot
       ON upper(slot.code_value) = upper(cat_prod_type_desc)
