-- Without sale_key and order_key, which are issued in no particular order.
SELECT sale_id, order_id, product_key, product_id, store_key, store_id,
       strftime(sale_date, '%Y%m%d')::INTEGER AS sale_date_key,
       quantity, unit_price, discount_pct, net_amount, TIMESTAMP '2025-06-30 12:00:00' AS loaded_at
FROM booked_lines
JOIN product_keys USING (product_id)
JOIN store_keys USING (store_id)
