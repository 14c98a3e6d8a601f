SELECT sale_id, order_id, product_id, quantity, net_amount,
       greatest(line_load, order_load) AS load_no, line_load < order_load AS waited
FROM {incremental/loaded_lines}
