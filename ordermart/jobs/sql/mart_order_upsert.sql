WITH last_touch AS (
    SELECT order_id,
           1 + (max(loaded_at) >= '2024-03-01')::BIGINT + (max(loaded_at) >= '2024-04-01')::BIGINT AS delivery
    FROM order_line
    GROUP BY order_id
)
SELECT line.*, delivery
FROM $repaired_lines line JOIN last_touch ON last_touch.order_id IS NOT DISTINCT FROM line.order_id
