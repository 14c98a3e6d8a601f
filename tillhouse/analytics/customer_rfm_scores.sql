WITH activity AS (
    SELECT customer_id, (DATE '2025-06-30' - max(order_date)::DATE)::INTEGER AS recency_days,
           count(*) AS total_orders, sum(total_amount)::DECIMAL(18, 2) AS total_spend
    FROM booked_orders GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER
           AS spend_score
FROM activity
