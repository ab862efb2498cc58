SELECT * EXCLUDE (logically_deleted) FROM portfolio_product WHERE logically_deleted = 0
