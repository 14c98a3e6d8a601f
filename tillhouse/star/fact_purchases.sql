-- Without purchase_key, which is issued in no particular order.
SELECT purchase_id, supplier_key, supplier_id, product_key, product_id, store_key, store_id,
       strftime(purchase_date, '%Y%m%d')::INTEGER AS purchase_date_key,
       quantity, unit_cost, total_cost, purchase_status, delivery_days,
       TIMESTAMP '2025-06-30 12:00:00' AS loaded_at
FROM booked_purchases
JOIN supplier_keys USING (supplier_id)
JOIN product_keys USING (product_id)
JOIN store_keys USING (store_id)
