SELECT portfolio_id, * EXCLUDE (portfolio_id, service_instance_id) FROM $portfolio_accounts
