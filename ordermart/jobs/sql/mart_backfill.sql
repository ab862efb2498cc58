WITH run_lines AS (SELECT * REPLACE (created::DATE AS run) FROM $quarter_lines)
SELECT run AS run_date, * EXCLUDE (run) FROM $repaired_runs
