SELECT * EXCLUDE (run, rules) FROM $quarter_lines
