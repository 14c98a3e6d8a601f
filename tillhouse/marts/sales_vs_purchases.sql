WITH movements(day, product_id, sold, bought, revenue, cost) AS (
    SELECT sale_day, product_id, quantity, 0, net_amount, 0 FROM booked_lines
    UNION ALL
    SELECT purchase_date::DATE, product_id, 0, coalesce(quantity, 0), 0, total_cost
    FROM booked_purchases
),
months AS (
    SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, product_id,
           sum(sold)::BIGINT AS total_sold, sum(bought)::BIGINT AS total_purchased,
           (sum(revenue) * 100)::BIGINT AS earned, (sum(cost) * 100)::BIGINT AS spent
    FROM movements WHERE day IN (FROM calendar_days) GROUP BY ALL
)
SELECT year, month, product_key, product_id, product_name, category, total_sold, total_purchased,
       (earned * 0.01)::DECIMAL(18, 2) AS revenue, (spent * 0.01)::DECIMAL(18, 2) AS cost,
       ((earned - spent) * 0.01)::DECIMAL(18, 2) AS gross_margin,
       coalesce(((earned - spent) * 20000 + sign(earned - spent) * earned) // nullif(2 * earned, 0)
                * 0.01, 0)::DECIMAL(18, 2) AS margin_pct,
       TIMESTAMP '2025-06-30 12:00:00' AS refreshed_at
FROM months JOIN product_keys USING (product_id)
