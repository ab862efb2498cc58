WITH lines AS (
    SELECT order_line_id, olp_created_dt::DATE AS sold_on, technology_code, subscription_id,
           bol_add_sub_flag = 1 AS claims,
           coalesce(bool_or(rownum = 1 AND upper(bol_action_type) = 'SALE'), false) AS is_sale
    FROM $enriched_lines
    GROUP BY ALL
), credited AS (
    SELECT *, claims AND row_number() OVER (PARTITION BY subscription_id, claims
                                            ORDER BY is_sale DESC, order_line_id) = 1 AS is_add
    FROM lines
), opened AS (
    SELECT subscription_id, technology_code, created::DATE AS opened_on
    FROM subscriptions
    WHERE logically_deleted = 0 AND created::DATE IN $quarter_days
), entries AS (
    SELECT sold_on AS report_date, credited.technology_code, is_sale, is_add,
           is_add AND sold_on IS DISTINCT FROM opened_on AS moved_in
    FROM credited LEFT JOIN opened USING (subscription_id)
    WHERE is_sale OR is_add
    UNION ALL BY NAME
    SELECT opened_on AS report_date, opened.technology_code, sold_on != opened_on AS moved_out,
           sold_on IS NULL AS has_no_line
    FROM opened LEFT JOIN (FROM credited WHERE is_add) USING (subscription_id)
    UNION ALL BY NAME
    SELECT report_date, technology_code, sales
    FROM (SELECT DISTINCT * FROM legacy_sales_report)
    WHERE report_date IN $quarter_days
)
SELECT report_date, coalesce(upper(trim(technology_code)), '?') AS technology_code,
       count(*) FILTER (is_sale) AS mart_sales,
       count(*) FILTER (is_sale AND NOT is_add) AS sales_without_add,
       count(*) FILTER (is_add AND NOT is_sale) AS adds_without_sale,
       count(*) FILTER (moved_in) AS adds_moved_in,
       count(*) FILTER (moved_out) AS adds_moved_out,
       count(*) FILTER (has_no_line) AS opened_without_line,
       mart_sales - sales_without_add + adds_without_sale - adds_moved_in + adds_moved_out
           + opened_without_line AS expected_legacy_sales,
       coalesce(sum(sales), 0)::BIGINT AS legacy_sales,
       legacy_sales - expected_legacy_sales AS unexplained, unexplained = 0 AS reconciled
FROM entries
GROUP BY 1, 2
