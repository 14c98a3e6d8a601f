WITH amounts(table_name, record_id, stated, derived) AS (
    SELECT 'raw.sales', sale_id, net_amount,
           round(quantity * unit_price::DECIMAL(30, 2) * (100 - discount_pct) * 0.01, 2)
               ::DECIMAL(18, 2)
    FROM raw_sales
    UNION ALL
    SELECT 'raw.purchases', purchase_id, total_cost, (quantity * unit_cost)::DECIMAL(18, 2)
    FROM raw_purchases
)
SELECT *, (stated - derived)::DECIMAL(18, 2) AS difference
FROM amounts
WHERE derived IS NOT NULL AND stated IS DISTINCT FROM derived
