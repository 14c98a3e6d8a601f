SELECT store_key, store_id, store_name, region, count(*) AS total_orders,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2)
           AS avg_order_value,
       sum(units)::BIGINT AS total_quantity, TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM {marts/store_orders}
GROUP BY ALL
