WITH lines AS (
    SELECT agent_id, nullif(greatest(created::DATE - effective_date::DATE, 0), 0) AS days_back
    FROM $live_lines
    WHERE agent_id IS NOT NULL AND created IS NOT NULL
)
SELECT agent_id, count(*) AS line_count, count(days_back) AS backdated_lines,
       backdated_lines / line_count AS backdated_share, median(days_back) AS median_days_back,
       line_count >= 30 AND backdated_share > 2 * (SELECT count(days_back) / count(*) FROM lines) AS is_outlier
FROM lines
GROUP BY agent_id
