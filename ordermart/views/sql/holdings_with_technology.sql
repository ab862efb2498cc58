SELECT portfolio_product_id, subscription_id, if(logically_deleted = 0, technology_code, NULL) AS technology_code
FROM $live_holdings LEFT JOIN subscriptions USING (subscription_id)
