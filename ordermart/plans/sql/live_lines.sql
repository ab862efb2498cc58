-- Each live order line once.
SELECT DISTINCT * FROM order_line WHERE logically_deleted = 0
