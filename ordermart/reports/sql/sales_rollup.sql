WITH winners AS (
    SELECT *, olp_created_dt::DATE AS sale_date, upper(cat_prod_type_desc) AS product_type,
           coalesce(bol_action_type, '?') AS action_type
    FROM $repaired_lines
    WHERE rownum = 1
)
SELECT (3 - grouping(sale_date) - grouping(product_type) - grouping(action_type))::BIGINT AS detail_level,
       sale_date, product_type, action_type, count(DISTINCT order_line_id) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT account_number) AS account_count,
       count(DISTINCT order_line_id) FILTER (systemfix_flag = 1) AS backdated_lines
FROM winners
GROUP BY ROLLUP (sale_date, product_type, action_type)
HAVING count(*) > 0
