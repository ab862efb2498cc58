-- The order lines of the default period, as a single run.
SELECT *, 0 AS run
FROM $lines_under_rules
WHERE created::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
