SELECT coalesce(strftime(sale_day, '%Y-%m'), 'unknown') AS sale_month, sale_day, sale_id, order_id,
       customer_id, channel, payment_method, product_id, product.product_name, product.category,
       store_id, quantity, net_amount
FROM booked_lines JOIN sold_products product USING (product_id)
