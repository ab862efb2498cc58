WITH weekly AS (
    SELECT upper(rpop_retailer_id) AS retailer_id, date_trunc('week', olp_created_dt)::DATE AS week_start,
           count(DISTINCT order_line_id) AS line_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT subscription_id) FILTER (bol_add_sub_flag = 1) AS new_subscriptions,
           count(DISTINCT order_line_id) FILTER (telephony_order_type IS NOT NULL) AS telephony_lines
    FROM $enriched_lines
    WHERE rpop_retailer_id IS NOT NULL
    GROUP BY ALL
)
SELECT weekly.*, weekly.order_count - coalesce(earlier.order_count, 0) AS order_change
FROM weekly LEFT JOIN weekly earlier
    ON earlier.retailer_id = weekly.retailer_id AND earlier.week_start = weekly.week_start - 7
