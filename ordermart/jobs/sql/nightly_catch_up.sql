WITH calls AS (
    SELECT day, min(called_at) AS called_at
    FROM $quarter_days
    JOIN unnest(['2024-02-29 06:00:00', '2024-03-01 06:00:00', '2024-04-01 06:00:00']::TIMESTAMP[])
        AS times(called_at) ON day < called_at::DATE
    GROUP BY day
), run_lines AS (
    SELECT line.*, day AS run
    FROM $lines_under_rules line JOIN calls ON created::DATE = day AND loaded_at < called_at
)
SELECT run AS run_date, staged.* EXCLUDE (run), called_at::DATE AS staged_on
FROM $repaired_runs staged JOIN calls ON run = day
