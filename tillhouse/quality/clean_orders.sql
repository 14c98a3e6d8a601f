SELECT * FROM passing_orders
