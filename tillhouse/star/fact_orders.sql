-- Without order_key, which is issued in no particular order.
SELECT order_id, customer_key, customer_id, store_key, store_id,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
       order_status, payment_method, channel, total_amount,
       (SELECT count(*) FROM raw_sales line WHERE line.order_id = header.order_id) AS item_count,
       TIMESTAMP '2025-06-30 12:00:00' AS loaded_at
FROM booked_orders header
JOIN customer_keys USING (customer_id)
JOIN store_keys USING (store_id)
