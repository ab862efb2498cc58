WITH stages(stage, reused) AS (
    VALUES ('base_lines', true), ('unit_candidates', true), ('latest_unit', true),
           ('enriched_lines', false), ('billed_lines', false), ('repaired_lines', false)
)
SELECT stage, count(order_line_id) AS row_count, count(DISTINCT order_line_id) AS line_count, reused
FROM stages LEFT JOIN $staged_line_ids USING (stage)
GROUP BY stage, reused
