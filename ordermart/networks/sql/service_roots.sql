WITH closure AS MATERIALIZED $service_ancestor_closure, ends AS (
    SELECT DISTINCT ON (closure.service_instance_id) closure.*, parent_id, live_parent_id
    FROM closure JOIN $service_tree tree ON tree.service_instance_id = ancestor_id
    ORDER BY closure.service_instance_id, hops DESC
)
SELECT service_instance_id, ancestor_id AS top_id, hops, if(parent_id <> 'NULL', 'broken', 'root') AS outcome
FROM ends
WHERE live_parent_id IS NULL
UNION ALL
SELECT ends.service_instance_id, min(ring.ancestor_id), NULL, 'cycle'
FROM ends JOIN closure ring ON ring.service_instance_id = ends.live_parent_id
GROUP BY ends.service_instance_id
