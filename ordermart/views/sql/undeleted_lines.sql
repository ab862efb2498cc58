SELECT * FROM order_line WHERE logically_deleted = 0
