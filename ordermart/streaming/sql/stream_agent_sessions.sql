WITH paused AS (
    SELECT *, created - INTERVAL 30 MINUTE > lag(created) OVER (PARTITION BY agent_id ORDER BY created) AS opens
    FROM $live_lines
    WHERE agent_id IS NOT NULL AND created IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agent_id ORDER BY created) AS session_no FROM paused
)
SELECT agent_id, min(created) AS session_start, max(created) AS session_end,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY agent_id, session_no
