WITH earlier AS $live_accounts, later AS (
    SELECT * EXCLUDE (logically_deleted) FROM billing_account_next WHERE logically_deleted = 0
), versions AS (
    SELECT DATE '2024-04-01' AS valid_from, NULL::DATE AS valid_to, NULL::VARCHAR AS end_reason, *
    FROM (FROM earlier INTERSECT FROM later)
    UNION ALL
    SELECT DATE '2024-04-02', NULL, NULL, * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT DATE '2024-04-01', DATE '2024-04-02',
           CASE WHEN billing_account_id IN (SELECT billing_account_id FROM later) THEN 'changed'
                WHEN billing_account_id IN (SELECT billing_account_id FROM billing_account_next) THEN 'deleted'
                ELSE 'missing' END, *
    FROM (FROM earlier EXCEPT FROM later)
)
SELECT billing_account_id, * EXCLUDE (billing_account_id) FROM versions
