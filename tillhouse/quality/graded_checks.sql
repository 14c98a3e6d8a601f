-- The standard checks over all rows (sees_all), and over the rows known at three run times.
WITH runs(logged_at, sees_all) AS (
    VALUES (TIMESTAMP '2025-04-30 12:00:00', false), (TIMESTAMP '2025-05-31 12:00:00', false),
           (TIMESTAMP '2025-06-30 12:00:00', false), (TIMESTAMP '2025-06-30 12:00:00', true)
),
seen_orders AS (
    SELECT * FROM runs JOIN raw_orders ON sees_all OR coalesce(ingested_at <= logged_at, true)
),
seen_sales AS (
    SELECT * FROM runs JOIN raw_sales ON sees_all OR coalesce(ingested_at <= logged_at, true)
),
seen_purchases AS (
    SELECT * FROM runs JOIN raw_purchases ON sees_all OR coalesce(ingested_at <= logged_at, true)
),
outcomes AS (
    SELECT logged_at, sees_all, unnest([1, 2, 3, 4, 5]) AS log_id,
           unnest([customer_id IS NULL, total_amount < 0, order_date > logged_at,
                   order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED'),
                   copy_no > 1]) AS failed
    FROM (SELECT *, row_number() OVER (PARTITION BY logged_at, sees_all, order_id) AS copy_no
          FROM seen_orders)
    UNION ALL
    SELECT logged_at, sees_all, unnest([6, 7, 8, 9]),
           unnest([order_id IS NULL, parents IS NULL OR (order_id IS NOT NULL AND copies IS NULL),
                   quantity <= 0, net_amount < 0])
    FROM seen_sales
    LEFT JOIN (SELECT logged_at, sees_all, order_id, count(*) AS copies
              FROM seen_orders GROUP BY ALL)
        USING (logged_at, sees_all, order_id)
    LEFT JOIN (SELECT logged_at, sees_all, count(*) AS parents FROM seen_orders GROUP BY ALL)
        USING (logged_at, sees_all)
    UNION ALL
    SELECT logged_at, sees_all, unnest([10, 11, 12]),
           unnest([supplier_id IS NULL,
                   purchase_status NOT IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED'),
                   total_cost < 0])
    FROM seen_purchases
),
checks(log_id, table_name, check_name, check_type) AS (
    VALUES (1, 'raw.orders', 'NULL customer_id', 'Completeness'),
           (2, 'raw.orders', 'Negative amount', 'Validity'),
           (3, 'raw.orders', 'Future order_date', 'Validity'),
           (4, 'raw.orders', 'Invalid status', 'Validity'),
           (5, 'raw.orders', 'Duplicate order_id', 'Uniqueness'),
           (6, 'raw.sales', 'NULL order_id', 'Completeness'),
           (7, 'raw.sales', 'Orphaned order_id', 'Ref. Integrity'),
           (8, 'raw.sales', 'Zero/neg quantity', 'Validity'),
           (9, 'raw.sales', 'Negative net_amount', 'Validity'),
           (10, 'raw.purchases', 'NULL supplier_id', 'Completeness'),
           (11, 'raw.purchases', 'Invalid status', 'Validity'),
           (12, 'raw.purchases', 'Negative cost', 'Validity')
),
counted AS (
    SELECT logged_at, sees_all, log_id, greatest(count(seen), 1) AS total_records,
           count(*) FILTER (failed) AS failed_records
    FROM (SELECT *, unnest(range(1, 13)) AS log_id FROM runs)
    LEFT JOIN (SELECT *, true AS seen FROM outcomes) USING (logged_at, sees_all, log_id)
    GROUP BY ALL
)
SELECT *,
       (((total_records - failed_records) * 2000000 + total_records) // (2 * total_records)
           * 0.0001)::DECIMAL(8, 4) AS pass_rate,
       CASE WHEN failed_records * 10 >= total_records THEN 'FAIL'
            WHEN failed_records > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM counted JOIN checks USING (log_id)
