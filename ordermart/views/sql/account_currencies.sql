SELECT account.billing_account_id, own.currency, shared.currency AS portfolio_currency
FROM $live_accounts account
JOIN $portfolio_accounts latest USING (portfolio_id)
LEFT JOIN $currencies own ON own.currency_code = account.currency_code
LEFT JOIN $currencies shared ON shared.currency_code = latest.currency_code
