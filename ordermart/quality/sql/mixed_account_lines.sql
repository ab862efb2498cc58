WITH accounts AS (
    SELECT billing_account_id, service_instance_id,
           [if(account_number IS NULL, NULL, 'account_number'),
            if(created IS NULL, NULL, 'account_created_date'),
            if(currency IS NULL, NULL, 'account_currency_code'),
            if(customer_type_code IS NULL, NULL, 'account_type_code'),
            if(customer_sub_type_code IS NULL, NULL, 'account_sub_type_code')] AS filled
    FROM $live_accounts LEFT JOIN $currencies USING (currency_code)
), pairs AS MATERIALIZED (
    SELECT order_line_id, own.billing_account_id, lender.billing_account_id AS lending_account_id,
           [name FOR name IN lender.filled
            IF NOT list_contains(own.filled, name) AND own.billing_account_id <> lender.billing_account_id] AS borrowed_columns
    FROM $base_lines
    LEFT JOIN $billing_services USING (service_instance_id)
    LEFT JOIN $portfolio_accounts latest USING (portfolio_id)
    LEFT JOIN accounts own ON own.service_instance_id = nullif(billing_service_id, 'NULL')
    LEFT JOIN accounts lender ON lender.billing_account_id = latest.billing_account_id
)
SELECT DISTINCT * FROM pairs WHERE len(borrowed_columns) > 0
