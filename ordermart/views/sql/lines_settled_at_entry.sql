SELECT order_line_id, created, status_changed
FROM order_line
WHERE abs(epoch_us(status_changed) - epoch_us(created)) <= 3000000
