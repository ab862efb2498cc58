WITH slotted AS (
    SELECT order_id, order_line_id, bol_action_sale_type AS sale_type, code_desc AS slot,
           row_number() OVER (ORDER BY saletyperanking NULLS FIRST, order_line_id) AS standing
    FROM $base_lines
    LEFT JOIN code_lookup ON upper(code_value) = upper(cat_prod_type_desc) AND applies_to = 'PRODUCT_SLOT'
         AND code_desc IN ('type_73', 'type_74', 'type_21', 'type_31', 'type_41', 'type_51')
    WHERE order_id IS NOT NULL
)
SELECT order_id,
       first(sale_type ORDER BY standing) FILTER (slot = 'type_73') AS type_73,
       first(sale_type ORDER BY standing) FILTER (slot = 'type_74') AS type_74,
       first(sale_type ORDER BY standing) FILTER (slot = 'type_21') AS type_21,
       first(sale_type ORDER BY standing) FILTER (slot = 'type_31') AS type_31,
       first(sale_type ORDER BY standing) FILTER (slot = 'type_41') AS type_41,
       first(sale_type ORDER BY standing) FILTER (slot = 'type_51') AS type_51,
       count(DISTINCT order_line_id) AS line_count,
       line_count - count(DISTINCT order_line_id) FILTER (slot IS NOT NULL) AS other_lines
FROM slotted
GROUP BY order_id
