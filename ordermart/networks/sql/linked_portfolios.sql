WITH RECURSIVE ties AS MATERIALIZED (
    SELECT 'order ' || order_id AS tie, portfolio_id
    FROM $live_lines JOIN $live_holdings USING (portfolio_product_id)
    UNION SELECT 'account ' || account_number, portfolio_id FROM $live_accounts
), links AS MATERIALIZED (
    SELECT DISTINCT here.portfolio_id AS other, there.portfolio_id AS onward
    FROM ties here JOIN ties there USING (tie)
    WHERE here.portfolio_id <> there.portfolio_id
), reach AS (
    SELECT portfolio_id, portfolio_id AS other
    FROM (SELECT portfolio_id FROM $live_holdings UNION SELECT portfolio_id FROM $live_accounts)
    WHERE portfolio_id IS NOT NULL
    UNION
    SELECT portfolio_id, onward FROM reach JOIN links USING (other)
)
SELECT portfolio_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY portfolio_id
