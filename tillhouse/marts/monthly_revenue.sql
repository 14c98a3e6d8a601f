SELECT year(sale_day)::INTEGER AS year, month(sale_day)::INTEGER AS month,
       monthname(sale_day) AS month_name, product.category,
       count(DISTINCT order_no) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(net_amount)::DECIMAL(18, 2) AS net_revenue,
       TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM booked_lines JOIN sold_products product USING (product_id)
WHERE sale_day IN (FROM calendar_days)
GROUP BY ALL
