WITH spending AS (
    SELECT customer_id, count(*) AS total_orders, sum(total_amount)::DECIMAL(18, 2) AS total_spend,
           min(order_date)::DATE AS first_purchase_date, max(order_date)::DATE AS last_purchase_date
    FROM booked_orders
    WHERE order_date::DATE IN (FROM calendar_days)
    GROUP BY ALL
)
SELECT customer_key, customer_id, customer_name, customer_segment, total_orders, total_spend,
       (((total_spend * 200)::BIGINT + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(18, 2)
           AS avg_order_value,
       first_purchase_date, last_purchase_date, ltv_tier,
       TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM spending
ASOF JOIN value_tiers ON total_spend >= from_spend
JOIN {star/dim_customer} USING (customer_id)
