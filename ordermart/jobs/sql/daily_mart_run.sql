WITH run_lines AS (SELECT *, 0 AS run FROM $lines_under_rules WHERE created::DATE = DATE '2024-02-29')
SELECT * EXCLUDE (run) FROM $repaired_runs
