SELECT * EXCLUDE (logically_deleted) FROM billing_account WHERE logically_deleted = 0
