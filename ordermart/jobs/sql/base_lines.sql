WITH run_lines AS $quarter_lines
SELECT * EXCLUDE (run, rules) FROM $base_runs
