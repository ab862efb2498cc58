WITH RECURSIVE tree AS MATERIALIZED $service_tree, walk AS (
    SELECT [service_instance_id] AS path FROM tree
    UNION ALL
    SELECT path || [live_parent_id]
    FROM walk JOIN tree ON service_instance_id = path[-1]
    WHERE NOT list_contains(path, live_parent_id)
)
SELECT path[1] AS service_instance_id, path[-1] AS ancestor_id, len(path) - 1 AS hops FROM walk
