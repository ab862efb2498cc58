SELECT order_line_id, created - INTERVAL 3 SECOND AS earliest_subscription FROM order_line
