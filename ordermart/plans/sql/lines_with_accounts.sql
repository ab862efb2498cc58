-- The relation unbilled, which has a service and a portfolio, with the six account columns.
WITH by_service AS (
    SELECT service.service_instance_id, account.* EXCLUDE (service_instance_id), currency
    FROM $billing_services service
    JOIN $live_accounts account ON account.service_instance_id = nullif(billing_service_id, 'NULL')
    LEFT JOIN $currencies USING (currency_code)
), by_portfolio AS (
    FROM $portfolio_accounts LEFT JOIN $currencies USING (currency_code)
)
SELECT unbilled.*,
       coalesce(s.billing_account_id, p.billing_account_id) AS billing_account_id,
       coalesce(s.account_number, p.account_number) AS account_number,
       coalesce(s.created, p.created)::DATE AS account_created_date,
       coalesce(s.currency, p.currency, '?') AS account_currency_code,
       coalesce(s.customer_type_code, p.customer_type_code, '?') AS account_type_code,
       coalesce(s.customer_sub_type_code, p.customer_sub_type_code, '?') AS account_sub_type_code
FROM unbilled
LEFT JOIN by_service s ON s.service_instance_id = unbilled.service_instance_id
LEFT JOIN by_portfolio p ON p.portfolio_id = unbilled.portfolio_id
