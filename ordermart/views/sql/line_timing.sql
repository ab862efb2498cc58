SELECT order_line_id,
       CASE sign(effective_date::DATE - created::DATE)
           WHEN -1 THEN 'backdated' WHEN 1 THEN 'deferred' ELSE 'as_entered' END AS timing
FROM order_line
