SELECT order_line_id, coalesce(salespeed, '?') AS salespeed, coalesce(interest_source, '?') AS interest_source
FROM order_line
