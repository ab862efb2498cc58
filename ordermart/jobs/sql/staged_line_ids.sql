-- The line id of every row of every staging table.
SELECT 'base_lines' AS stage, order_line_id FROM $base_lines
UNION ALL SELECT 'unit_candidates', order_line_id FROM $unit_candidates
UNION ALL SELECT 'latest_unit', order_line_id FROM $latest_unit
UNION ALL SELECT 'enriched_lines', order_line_id FROM $enriched_lines
UNION ALL SELECT 'billed_lines', order_line_id FROM $billed_lines
UNION ALL SELECT 'repaired_lines', order_line_id FROM $repaired_lines
