SELECT billing_account_id, account_number, coalesce(money.code_desc, '?') AS currency,
       coalesce(kind.code_desc, '?') AS customer_type, coalesce(sub.code_desc, '?') AS customer_sub_type,
       if(currency_code IS DISTINCT FROM money.code_value, ['currency_code'], [])
       || if(customer_type_code IS DISTINCT FROM kind.code_value, ['customer_type_code'], [])
       || if(customer_sub_type_code IS DISTINCT FROM sub.code_value, ['customer_sub_type_code'], []) AS unknown_codes
FROM $live_accounts
LEFT JOIN code_lookup money ON money.code_value = currency_code AND money.applies_to = 'WAREHOUSE/CURRENCY/SHORT_DISPLAY'
LEFT JOIN code_lookup kind ON kind.code_value = customer_type_code AND kind.applies_to = 'CUSTOMER_TYPE'
LEFT JOIN code_lookup sub ON sub.code_value = customer_sub_type_code AND sub.applies_to = 'CUSTOMER_SUB_TYPE'
