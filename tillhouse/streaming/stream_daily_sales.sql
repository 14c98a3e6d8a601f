SELECT sale_day AS full_date, channel, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(net_amount)::DECIMAL(18, 2) AS net_revenue
FROM booked_lines
WHERE sale_day IN (FROM calendar_days)
GROUP BY ALL
