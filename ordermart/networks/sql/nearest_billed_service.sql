WITH nearest AS (
    SELECT DISTINCT ON (closure.service_instance_id) closure.*, billing_account_id
    FROM $service_ancestor_closure closure
    JOIN $live_accounts account ON nullif(account.service_instance_id, 'NULL') = ancestor_id
    ORDER BY closure.service_instance_id, hops, billing_account_id
)
SELECT service_instance_id, ancestor_id AS billed_service_id, hops, billing_account_id,
       ancestor_id IS NOT DISTINCT FROM coalesce(grandparent_id, parent_id, service_instance_id) AS two_level_agrees
FROM $service_tree LEFT JOIN nearest USING (service_instance_id)
