SELECT ancestor_id AS service_instance_id, count(DISTINCT closure.service_instance_id) AS subtree_services,
       count(order_line_id) FILTER (hops = 0) AS own_lines, count(order_line_id) AS subtree_lines,
       max(created) AS last_line_at
FROM $service_ancestor_closure closure LEFT JOIN $live_lines USING (service_instance_id)
GROUP BY ancestor_id
