WITH loaded AS (
    SELECT 'raw.orders' AS tbl, total_amount AS amount, ingested_at FROM raw_orders
    UNION ALL
    SELECT 'raw.sales',
           round(quantity * unit_price::DECIMAL(30, 2) * (100 - discount_pct) * 0.01, 2),
           ingested_at
    FROM raw_sales
    UNION ALL
    SELECT 'raw.purchases', quantity * unit_cost::DECIMAL(30, 2), ingested_at FROM raw_purchases
)
SELECT names.tbl, count(loaded.tbl) AS n,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_sum,
       count(loaded.tbl) - count(amount) AS null_amounts,
       count(loaded.tbl) FILTER (ingested_at IS NULL OR ingested_at = '2025-06-30 12:00:00')
           AS stamped_rows
FROM (VALUES ('raw.orders'), ('raw.sales'), ('raw.purchases')) names(tbl)
LEFT JOIN loaded ON loaded.tbl = names.tbl
GROUP BY names.tbl
