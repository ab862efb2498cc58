SELECT order_line_id, day, source_rows,
       count(*) FILTER (stage = 'base_lines') AS base_rows,
       count(*) FILTER (stage = 'unit_candidates') AS candidate_rows,
       count(*) FILTER (stage = 'latest_unit') AS unit_rows,
       count(*) FILTER (stage = 'enriched_lines') AS enriched_rows,
       count(*) FILTER (stage = 'billed_lines') AS billed_rows,
       count(*) FILTER (stage = 'repaired_lines') AS repaired_rows
FROM (SELECT order_line_id, created::DATE AS day, count(*) AS source_rows FROM $quarter_lines GROUP BY ALL)
LEFT JOIN $staged_line_ids USING (order_line_id)
GROUP BY ALL
