-- Both histories are staged in one pass, as runs told apart by day and by whether late lines count.
WITH run_lines AS MATERIALIZED (
    SELECT * REPLACE (concat('before ', created::DATE) AS run)
    FROM $quarter_lines WHERE loaded_at < '2024-03-15'
    UNION ALL
    SELECT * REPLACE (concat('after ', created::DATE) AS run) FROM $quarter_lines
), run_sizes AS MATERIALIZED (
    SELECT run, count(*) AS size FROM $repaired_runs GROUP BY run
), entries(run_date, restated, rows_before, rows_after) AS (
    SELECT day, false, 0, 0 FROM $quarter_days
    UNION ALL
    SELECT DISTINCT created::DATE, true, 0, 0 FROM $quarter_lines WHERE loaded_at >= '2024-03-15'
    UNION ALL
    SELECT run[-10:]::DATE, false, if(run LIKE 'before%', size, 0), if(run LIKE 'after%', size, 0)
    FROM run_sizes
)
SELECT run_date, bool_or(restated) AS restated, max(rows_before) AS rows_before,
       max(rows_after) AS rows_after
FROM entries
GROUP BY run_date
