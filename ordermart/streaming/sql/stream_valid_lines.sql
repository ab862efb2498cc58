SELECT DISTINCT * EXCLUDE (rownum, rownum2) FROM $base_lines
