WITH base AS MATERIALIZED $base_lines
SELECT winner.order_line_id, winner.product_sk, winner.order_id, winner.cat_prod_type_desc,
       winner.prod_desc, winner.bol_action_type, winner.bol_action_sale_type, winner.saletyperanking,
       count(DISTINCT rival.order_line_id) AS competing_lines,
       count(DISTINCT rival.order_line_id)
           FILTER (rival.saletyperanking IS NOT DISTINCT FROM winner.saletyperanking) AS tied_lines,
       list_sort(list_distinct(list(nullif(rival.bol_action_sale_type, winner.bol_action_sale_type)))) AS beaten_sale_types
FROM base winner JOIN base rival
    ON rival.order_id IS NOT DISTINCT FROM winner.order_id
   AND rival.cat_prod_type_desc = winner.cat_prod_type_desc
   AND rival.prod_desc IS NOT DISTINCT FROM winner.prod_desc
WHERE winner.rownum = 1
GROUP BY ALL
