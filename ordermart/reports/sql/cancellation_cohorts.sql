WITH lines AS (
    SELECT date_trunc('week', created)::DATE AS week_start, coalesce(salespeed, '?') AS salespeed,
           upper(status_code) = 'CNCLED' AS lost, epoch_us(status_changed) - epoch_us(created) AS delay
    FROM $live_lines
    WHERE created IS NOT NULL
)
SELECT week_start, salespeed, count(*) AS line_count, count(*) FILTER (lost) AS cancelled_lines,
       count(*) FILTER (lost AND delay IS NULL) AS undated,
       count(*) FILTER (lost AND delay <= 0) AS at_creation,
       count(*) FILTER (lost AND delay BETWEEN 1 AND 86400000000) AS within_1d,
       count(*) FILTER (lost AND delay BETWEEN 1 AND 7 * 86400000000) AS within_7d,
       count(*) FILTER (lost AND delay BETWEEN 1 AND 30 * 86400000000) AS within_30d,
       cancelled_lines / line_count AS cancel_rate
FROM lines
GROUP BY week_start, salespeed
