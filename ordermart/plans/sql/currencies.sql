SELECT code_value AS currency_code, code_desc AS currency
FROM code_lookup
WHERE applies_to = 'WAREHOUSE/CURRENCY/SHORT_DISPLAY'
