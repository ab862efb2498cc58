SELECT order_line_id, created AS ol_created, action_code AS ol_action, bundle_id AS ol_bundle_id
FROM order_line
