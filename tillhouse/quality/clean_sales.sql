SELECT * FROM raw_sales WHERE net_amount >= 0 AND quantity >= 1
