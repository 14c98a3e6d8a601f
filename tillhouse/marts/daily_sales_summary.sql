SELECT sale_day AS full_date, count(DISTINCT order_no) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS gross_revenue,
       sum(net_amount)::DECIMAL(18, 2) AS net_revenue,
       (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2)
           AS avg_order_value,
       TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM booked_lines
WHERE sale_day IN (FROM calendar_days)
GROUP BY sale_day
