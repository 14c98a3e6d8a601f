SELECT product_key, product_id, product.product_name, product.category,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(net_amount)::DECIMAL(18, 2) AS total_revenue,
       (((sum(unit_price) * 200)::BIGINT + sign(sum(unit_price)) * count(unit_price))
           // (2 * count(unit_price)) * 0.01)::DECIMAL(18, 2) AS avg_unit_price,
       count(DISTINCT order_no) AS order_count, TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM booked_lines JOIN product_keys product USING (product_id)
GROUP BY ALL
