SELECT * EXCLUDE (day, candidate_rows, unit_rows),
       CASE WHEN source_rows > 1 THEN 'source' WHEN base_rows > 1 THEN 'base'
            WHEN enriched_rows > 1 THEN 'enriched' WHEN billed_rows > 1 THEN 'billed'
            ELSE 'repaired' END AS first_stage
FROM $rows_per_line
WHERE repaired_rows > 1
