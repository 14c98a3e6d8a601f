SELECT 'raw_orders' AS tbl, count(*) AS n FROM raw_orders
UNION ALL SELECT 'raw_sales', count(*) FROM raw_sales
UNION ALL SELECT 'raw_purchases', count(*) FROM raw_purchases
UNION ALL SELECT 'order_updates', count(*) FROM order_updates
UNION ALL SELECT 'customer_profiles', count(*) FROM customer_profiles
UNION ALL SELECT 'sales_feed', count(*) FROM sales_feed
UNION ALL SELECT 'purchase_files', count(*) FROM purchase_files
UNION ALL SELECT 'quality_rules', count(*) FROM quality_rules
