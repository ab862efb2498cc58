WITH nightly AS MATERIALIZED $mart_backfill, versions AS (
    SELECT 'whole' AS version, * FROM $repaired_lines
    UNION ALL SELECT 'daily', * EXCLUDE (run_date) FROM nightly
), lines AS $line_versions
SELECT order_id, run_days,
       sum(daily.row_count)::BIGINT AS daily_rows, sum(whole.row_count)::BIGINT AS whole_rows,
       count(*) FILTER (daily.wins) AS daily_winners, count(*) FILTER (whole.wins) AS whole_winners,
       count(*) FILTER (daily.ranks IS DISTINCT FROM whole.ranks) AS reranked_lines,
       count(*) FILTER (daily.accounts IS DISTINCT FROM whole.accounts) AS rebilled_lines
FROM (FROM lines WHERE version = 'daily') daily
JOIN (FROM lines WHERE version = 'whole') whole USING (order_id, order_line_id)
JOIN (SELECT order_id, count(DISTINCT run_date) AS run_days FROM nightly GROUP BY ALL) USING (order_id)
GROUP BY order_id, run_days
HAVING reranked_lines + rebilled_lines > 0 OR daily_rows <> whole_rows
