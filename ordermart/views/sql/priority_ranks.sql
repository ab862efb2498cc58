SELECT order_id, order_line_id, product_sk, saletyperanking, rownum FROM $base_lines
