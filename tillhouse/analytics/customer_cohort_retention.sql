WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM booked_orders GROUP BY ALL
),
activity AS (
    SELECT cohort_month,
           date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since,
           cohort_size, count(DISTINCT customer_id) AS active_customers,
           sum(total_amount)::DECIMAL(18, 2) AS revenue
    FROM booked_orders
    JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
        USING (customer_id)
    GROUP BY ALL
)
SELECT *, ((active_customers * 20000 + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
              AS retention_pct
FROM activity
