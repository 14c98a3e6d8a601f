SELECT change_id, order_id, order_status, changed_at,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
           AS next_changed_at
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY change_type <> 'DELETE' AND order_status IN ('PENDING', 'PROCESSING', 'SHIPPED')
    AND coalesce(next_changed_at, TIMESTAMP '2025-06-30 12:00:00') > changed_at + INTERVAL 72 HOURS
