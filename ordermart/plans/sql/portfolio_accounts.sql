-- Each portfolio's most recently updated live account.
SELECT DISTINCT ON (portfolio_id) *
FROM $live_accounts
WHERE portfolio_id IS NOT NULL
ORDER BY portfolio_id, last_update DESC NULLS LAST, billing_account_id DESC
