SELECT year, week_of_year, min(full_date) AS first_sale_day,
       count(DISTINCT order_no) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(net_amount)::DECIMAL(18, 2) AS net_revenue,
       coalesce(sum(net_amount) FILTER (is_weekend), 0)::DECIMAL(18, 2) AS weekend_revenue,
       TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM booked_lines JOIN {star/dim_date} ON full_date = sale_day
GROUP BY ALL
