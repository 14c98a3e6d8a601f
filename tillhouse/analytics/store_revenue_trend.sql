WITH takings AS (
    SELECT store_id, order_date::DATE AS full_date, sum(total_amount) AS amount
    FROM booked_orders WHERE order_date::DATE IN (FROM calendar_days) GROUP BY ALL
),
series AS (
    SELECT store_id, full_date, coalesce(amount, 0)::DECIMAL(18, 2) AS revenue
    FROM (SELECT store_id, unnest((SELECT list(full_date) FROM calendar_days)) AS full_date
          FROM (SELECT DISTINCT store_id FROM takings))
    LEFT JOIN takings USING (store_id, full_date)
)
SELECT *, (sum(revenue) OVER (days ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d,
       (sum(revenue) OVER (days ROWS 27 PRECEDING))::DECIMAL(18, 2) AS revenue_28d,
       lag(revenue, 364) OVER days AS revenue_year_before
FROM series
WINDOW days AS (PARTITION BY store_id ORDER BY full_date)
