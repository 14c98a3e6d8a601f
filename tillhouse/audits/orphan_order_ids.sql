SELECT order_id, count(*) AS line_count, coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS net_amount,
       min(sale_date) AS first_sale_at, max(sale_date) AS last_sale_at
FROM raw_sales ANTI JOIN raw_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
