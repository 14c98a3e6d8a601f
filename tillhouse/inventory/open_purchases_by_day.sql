SELECT supplier_id, full_date, count(*) AS open_purchases,
       sum(total_cost)::DECIMAL(18, 2) AS open_cost,
       count(*) FILTER (expected_delivery::DATE < full_date) AS overdue_purchases
FROM raw_purchases
JOIN calendar_days
    ON full_date >= purchase_date::DATE AND full_date < coalesce(actual_delivery::DATE, 'infinity')
WHERE supplier_id IS NOT NULL AND total_cost >= 0
  AND (purchase_status IN ('ORDERED', 'IN_TRANSIT')
       OR purchase_status = 'DELIVERED' AND actual_delivery IS NOT NULL)
GROUP BY ALL
