SELECT * FROM product_dim WHERE upper(product_type) NOT IN ('DTV PV BONUS', 'TALK USAGE')
