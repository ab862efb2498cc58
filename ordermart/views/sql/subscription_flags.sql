SELECT DISTINCT order_line_id, subscription_id, bol_add_sub_flag FROM $enriched_lines
