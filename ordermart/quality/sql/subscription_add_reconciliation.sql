WITH opened AS (
    SELECT subscription_id, created::DATE AS created_date,
           coalesce(subscriptions.technology_code, '?') AS technology_code,
           count(DISTINCT order_line_id) FILTER (bol_add_sub_flag = 1) AS claims
    FROM subscriptions LEFT JOIN $enriched_lines USING (subscription_id)
    WHERE logically_deleted = 0 AND created::DATE IN $quarter_days
    GROUP BY ALL
)
SELECT created_date, technology_code, count(*) AS subscription_count,
       count(*) FILTER (claims = 0) AS unclaimed, count(*) FILTER (claims = 1) AS claimed_once,
       count(*) FILTER (claims > 1) AS claimed_many, sum(claims)::BIGINT AS claiming_lines
FROM opened
GROUP BY ALL
