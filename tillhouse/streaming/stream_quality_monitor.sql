WITH counted AS (
    SELECT ingested_at::DATE AS ingest_day, source_system, check_name, count(*) AS total_records,
           count(*) FILTER (failed) AS failed_records
    FROM (
        SELECT *,
               unnest(['NULL customer_id', 'Negative amount', 'Future order_date',
                       'Invalid status']) AS check_name,
               unnest([customer_id IS NULL, total_amount < 0,
                       order_date > TIMESTAMP '2025-06-30 12:00:00',
                       order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED')])
                   AS failed
        FROM raw_orders
    )
    GROUP BY ALL
)
SELECT *,
       (((total_records - failed_records) * 2000000 + total_records) // (2 * total_records)
           * 0.0001)::DECIMAL(8, 4) AS pass_rate,
       CASE WHEN failed_records * 10 >= total_records THEN 'FAIL'
            WHEN failed_records > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM counted
