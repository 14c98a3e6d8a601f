WITH prices AS (
    SELECT product_id, purchase_date, max(unit_cost) AS unit_cost FROM raw_purchases
    WHERE unit_cost >= 0 AND purchase_status IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED')
      AND purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, line.product_id, count(*) AS line_count,
       count(*) - count(unit_cost) AS uncosted_lines, sum(net_amount)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(quantity * unit_cost), 0)::DECIMAL(18, 2) AS cost,
       coalesce(sum(net_amount - quantity * unit_cost), 0)::DECIMAL(18, 2) AS margin
FROM {quality/clean_sales} line
ASOF LEFT JOIN prices ON line.product_id = prices.product_id AND sale_date >= purchase_date
WHERE line.product_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY ALL
