SELECT order_id, order_line_id, bol_action_type, ol_created, rownum2 FROM $base_lines
