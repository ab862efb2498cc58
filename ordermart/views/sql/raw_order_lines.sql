SELECT * FROM order_line
