SELECT * FROM raw_purchases
WHERE purchase_status IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED')
  AND supplier_id IS NOT NULL AND total_cost >= 0
