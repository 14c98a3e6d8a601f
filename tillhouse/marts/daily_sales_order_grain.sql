SELECT days.* REPLACE (
    (((order_value * 200)::BIGINT + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(18, 2)
        AS avg_order_value)
FROM {marts/daily_sales_summary} days
JOIN (
    SELECT sale_day AS full_date, sum(total_amount) AS order_value
    FROM (SELECT DISTINCT sale_day, order_no, total_amount FROM booked_lines)
    GROUP BY ALL
) USING (full_date)
