SELECT order_line_id, action_code IS NULL AS lacks_action, retailproofofpurchaseid IS NOT NULL AS has_receipt
FROM order_line
