WITH run_lines AS $quarter_lines
SELECT * EXCLUDE (run) FROM $billed_runs
