SELECT * FROM (
    SELECT 'raw.orders' AS table_name, order_id AS record_id,
           CASE WHEN customer_id IS NULL THEN 'customer_id'
                WHEN (total_amount >= 0) IS NOT TRUE THEN 'total_amount'
                WHEN (order_date <= TIMESTAMP '2025-06-30 12:00:00') IS NOT TRUE THEN 'order_date'
                WHEN (order_status IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED')) IS NOT TRUE
                    THEN 'order_status'
                WHEN store_id IS NULL THEN 'store_id' END AS reason
    FROM raw_orders
    UNION ALL
    SELECT 'raw.sales', sale_id,
           CASE WHEN (quantity > 0) IS NOT TRUE THEN 'quantity'
                WHEN (net_amount >= 0) IS NOT TRUE THEN 'net_amount'
                WHEN (order_id IN (SELECT order_id FROM booked_orders)) IS NOT TRUE THEN 'order_id'
                WHEN product_id IS NULL THEN 'product_id'
                WHEN store_id IS NULL THEN 'store_id' END
    FROM raw_sales
    UNION ALL
    SELECT 'raw.purchases', purchase_id,
           CASE WHEN supplier_id IS NULL THEN 'supplier_id'
                WHEN (total_cost >= 0) IS NOT TRUE THEN 'total_cost'
                WHEN (purchase_status IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED'))
                    IS NOT TRUE THEN 'purchase_status'
                WHEN (product_id IN (SELECT product_id FROM sold_products)) IS NOT TRUE
                    THEN 'product_id'
                WHEN (store_id IN (SELECT store_id FROM known_stores)) IS NOT TRUE
                    THEN 'store_id' END
    FROM raw_purchases
)
WHERE reason IS NOT NULL
