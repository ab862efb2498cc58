-- Live services, with the parent that is itself a live service, if any.
WITH services AS (FROM service_instance WHERE logically_deleted = 0)
SELECT child.service_instance_id, child.parent_id, parent.service_instance_id AS live_parent_id,
       parent.parent_id AS grandparent_id
FROM services child
LEFT JOIN services parent ON parent.service_instance_id = nullif(child.parent_id, 'NULL')
