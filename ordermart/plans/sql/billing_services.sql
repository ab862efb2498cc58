-- Every known or mentioned service, with where at most two steps up lead.
WITH RECURSIVE walk AS (
    SELECT service_instance_id, service_instance_id AS billing_service_id, 0::BIGINT AS hops
    FROM (SELECT service_instance_id FROM order_line
          UNION SELECT service_instance_id FROM service_instance)
    WHERE service_instance_id IS NOT NULL
    UNION ALL
    SELECT walk.service_instance_id, step.parent_id, hops + 1
    FROM walk JOIN service_instance step ON step.service_instance_id = billing_service_id
    WHERE hops < 2 AND step.logically_deleted = 0 AND step.parent_id IS NOT NULL
)
SELECT DISTINCT ON (service_instance_id) * FROM walk ORDER BY service_instance_id, hops DESC
