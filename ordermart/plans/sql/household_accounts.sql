-- Each portfolio's least recently updated residential account.
SELECT DISTINCT ON (portfolio_id) *
FROM $residential_accounts
WHERE portfolio_id IS NOT NULL
ORDER BY portfolio_id, last_update NULLS FIRST, billing_account_id
