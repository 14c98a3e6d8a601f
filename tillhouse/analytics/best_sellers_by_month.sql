WITH months AS (
    SELECT date_trunc('month', sale_day)::DATE AS sale_month, product.category, product_id,
           sum(net_amount)::DECIMAL(18, 2) AS net_revenue, sum(quantity)::BIGINT AS total_quantity
    FROM booked_lines JOIN sold_products product USING (product_id)
    WHERE sale_day IN (FROM calendar_days)
    GROUP BY ALL
)
SELECT sale_month, category,
       (row_number() OVER (PARTITION BY sale_month, category ORDER BY net_revenue DESC, product_id))
           ::INTEGER AS sales_rank,
       product_id, net_revenue, total_quantity
FROM months
QUALIFY sales_rank <= 10
