SELECT order_line_id, olp_created_dt + INTERVAL 3 SECOND AS unit_deadline FROM $corrected_line_times
