WITH quarters AS (
    SELECT supplier_id, date_trunc('quarter', expected_delivery)::DATE AS due_quarter,
           count(*) AS n, count(*) FILTER (actual_delivery::DATE > expected_delivery::DATE) AS late,
           list_sort(list((actual_delivery::DATE - expected_delivery::DATE)::INTEGER)) AS delays
    FROM raw_purchases
    WHERE purchase_status = 'DELIVERED' AND supplier_id IS NOT NULL
      AND expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_id, due_quarter, n AS deliveries, late AS late_deliveries,
       (((n - late) * 20000 + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS kept_pct,
       delays[(n + 1) // 2] AS median_delay, delays[(9 * n + 9) // 10] AS p90_delay,
       delays[n] AS max_delay
FROM quarters
