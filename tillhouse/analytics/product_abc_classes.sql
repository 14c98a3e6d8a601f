WITH ranked AS (
    SELECT product_id, total_revenue, row_number() OVER chart AS revenue_rank,
           (sum(total_revenue) OVER chart)::DECIMAL(18, 2) AS cumulative_revenue,
           sum(total_revenue) OVER () AS all_revenue
    FROM {marts/top_products}
    WINDOW chart AS (ORDER BY total_revenue DESC, product_id)
)
SELECT * EXCLUDE (all_revenue),
       CASE WHEN cumulative_revenue - total_revenue < all_revenue * 0.80 THEN 'A'
            WHEN cumulative_revenue - total_revenue < all_revenue * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
