SELECT portfolio_id,
       (SELECT count(*) FROM $live_accounts own WHERE own.portfolio_id = latest.portfolio_id) AS account_count,
       (SELECT count(*) FROM $residential_accounts own WHERE own.portfolio_id = latest.portfolio_id) AS residential_count,
       latest.billing_account_id AS latest_account_id,
       household.billing_account_id AS residential_account_id,
       household.account_number AS residential_account_number
FROM $portfolio_accounts latest LEFT JOIN $household_accounts household USING (portfolio_id)
