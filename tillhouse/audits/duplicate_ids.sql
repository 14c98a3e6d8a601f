WITH records(table_name, record_id, content, ingested_at) AS (
    SELECT 'raw.orders', order_id, row(*COLUMNS(* EXCLUDE (ingested_at)))::VARCHAR, ingested_at
    FROM raw_orders
    UNION ALL
    SELECT 'raw.sales', sale_id, row(*COLUMNS(* EXCLUDE (ingested_at)))::VARCHAR, ingested_at
    FROM raw_sales
    UNION ALL
    SELECT 'raw.purchases', purchase_id, row(*COLUMNS(* EXCLUDE (ingested_at)))::VARCHAR,
           ingested_at
    FROM raw_purchases
)
SELECT table_name, record_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM records
GROUP BY ALL
HAVING count(*) > 1
