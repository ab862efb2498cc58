WITH credits AS (
    SELECT date_trunc('week', ol_created)::DATE AS week_start, bol_action_type, agent_id, count(*) AS order_count
    FROM $base_lines
    WHERE rownum2 = 1 AND order_id IS NOT NULL AND agent_id IS NOT NULL AND bol_action_type IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, bol_action_type, row_number() OVER (board ORDER BY order_count DESC, agent_id) AS place,
       agent_id, order_count, order_count / sum(order_count) OVER board AS order_share
FROM credits
WINDOW board AS (PARTITION BY week_start, bol_action_type)
QUALIFY place <= 10
