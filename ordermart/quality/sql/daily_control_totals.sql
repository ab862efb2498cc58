SELECT day AS created_date, coalesce(sum(source_rows), 0)::BIGINT AS source_rows,
       count(order_line_id) AS source_lines,
       coalesce(sum(COLUMNS(* EXCLUDE (day, order_line_id, source_rows))), 0)::BIGINT AS '\0',
       count(*) FILTER (repaired_rows > 0) AS mart_lines
FROM $quarter_days LEFT JOIN $rows_per_line USING (day)
GROUP BY day
