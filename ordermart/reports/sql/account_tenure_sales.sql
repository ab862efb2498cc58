SELECT account_currency_code, account_type_code,
       CASE WHEN olp_created_dt::DATE > account_created_date + 365 THEN 'established'
            WHEN olp_created_dt::DATE > account_created_date + 30 THEN 'first_year'
            WHEN account_created_date IS NOT NULL THEN 'new' ELSE 'unknown' END AS tenure_band,
       count(DISTINCT order_line_id) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT billing_account_id) AS account_count
FROM $billed_lines
WHERE upper(bol_action_type) = 'SALE'
GROUP BY ALL
