-- Billed lines of the relation run_lines.
WITH unbilled AS $enriched_runs
SELECT * EXCLUDE (service_instance_id, bol_add_sub_flag, bundle_id), bol_add_sub_flag, bundle_id
FROM $lines_with_accounts
