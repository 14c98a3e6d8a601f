SELECT sale_day AS full_date, count(DISTINCT order_no) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(net_amount)::DECIMAL(18, 2) AS net_revenue,
       max(greatest(line_load, order_load)) AS last_load
FROM {incremental/loaded_lines}
WHERE sale_day IN (FROM calendar_days)
GROUP BY sale_day
