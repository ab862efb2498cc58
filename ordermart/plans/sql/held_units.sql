-- Dated priceable units with the holding they price, once per link row.
SELECT portfolio_product_id, price_unit_id, created AS unit_created,
       coalesce(reference_id[:5], '?') AS cat_prod_id
FROM price_unit_link JOIN price_unit USING (price_unit_id)
WHERE portfolio_product_id IS NOT NULL AND created IS NOT NULL
