SELECT * FROM $repaired_lines
