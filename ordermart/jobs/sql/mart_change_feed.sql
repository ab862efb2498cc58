WITH versions AS (
    SELECT 'after' AS version, * FROM $repaired_lines
    UNION ALL (
        WITH run_lines AS (FROM $quarter_lines WHERE loaded_at < '2024-03-15')
        SELECT 'before', * EXCLUDE (run) FROM $repaired_runs
    )
), lines AS $line_versions
SELECT order_line_id, if(earlier.bag IS NULL, 'insert', 'update') AS change_type,
       coalesce(earlier.row_count, 0) AS rows_before, later.row_count AS rows_after,
       earlier.bag IS NOT NULL AND earlier.ranks IS DISTINCT FROM later.ranks AS ranks_changed,
       earlier.bag IS NOT NULL AND earlier.accounts IS DISTINCT FROM later.accounts AS account_changed
FROM (FROM lines WHERE version = 'after') later
LEFT JOIN (FROM lines WHERE version = 'before') earlier USING (order_line_id)
WHERE earlier.bag IS DISTINCT FROM later.bag
