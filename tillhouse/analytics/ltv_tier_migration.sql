WITH months AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month,
           sum(total_amount) AS spend
    FROM booked_orders WHERE order_date::DATE IN (FROM calendar_days) GROUP BY ALL
),
tiered AS (
    SELECT order_month, spend, ltv_tier AS to_tier,
           lag(ltv_tier, 1, 'New') OVER (PARTITION BY customer_id ORDER BY order_month) AS from_tier
    FROM (SELECT *, sum(spend) OVER (PARTITION BY customer_id ORDER BY order_month) AS so_far
          FROM months)
    ASOF JOIN value_tiers ON so_far >= from_spend
)
SELECT order_month, from_tier, to_tier, count(*) AS customers, sum(spend)::DECIMAL(18, 2) AS spend
FROM tiered
WHERE from_tier <> to_tier
GROUP BY ALL
