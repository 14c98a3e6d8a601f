WITH supplying AS (
    SELECT supplier_id, count(*) AS total_purchases, sum(total_cost)::DECIMAL(18, 2) AS total_spend,
           sum(delivery_days)::BIGINT AS days, count(delivery_days) AS dated,
           count(*) FILTER (purchase_status = 'DELIVERED') AS delivered,
           count(*) FILTER (purchase_status = 'DELIVERED' AND delivery_days <= 14) AS on_time
    FROM booked_purchases GROUP BY ALL
)
SELECT supplier_key, supplier_id, supplier_name, total_purchases, total_spend,
       ((days * 200 + sign(days) * dated) // (2 * dated) * 0.01)::DECIMAL(10, 2)
           AS avg_delivery_days,
       ((on_time * 20000 + delivered) // nullif(2 * delivered, 0) * 0.01)::DECIMAL(5, 2)
           AS on_time_pct,
       TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM supplying JOIN supplier_keys USING (supplier_id)
