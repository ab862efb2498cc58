-- Repaired lines of the relation run_lines.
WITH billed AS MATERIALIZED $billed_runs, repairs AS (
    SELECT run, order_id, unnest(list_distinct(list(household.account_number))) AS repair_number
    FROM billed LEFT JOIN $household_accounts household USING (portfolio_id)
    GROUP BY run, order_id
    HAVING count(DISTINCT billed.account_number) > 1
)
SELECT billed.* REPLACE (coalesce(repair_number, account_number) AS account_number)
FROM billed LEFT JOIN repairs USING (run, order_id)
