SELECT tbl, n, control_total::DECIMAL(38, 2) AS control_total FROM (
    SELECT 'audit.quality_log', count(*), sum(failed_records)::DECIMAL(38, 2)
    FROM {quality/quality_log}
    UNION ALL SELECT 'silver.dim_date', count(*), NULL FROM calendar_days
    UNION ALL SELECT 'silver.dim_customer', count(*), NULL FROM customer_keys
    UNION ALL SELECT 'silver.dim_product', count(*), NULL FROM product_keys
    UNION ALL SELECT 'silver.dim_supplier', count(*), NULL FROM supplier_keys
    UNION ALL SELECT 'silver.dim_store', count(*), NULL FROM store_keys
    UNION ALL SELECT 'silver.fact_orders', count(*), coalesce(sum(total_amount), 0)
              FROM booked_orders
    UNION ALL SELECT 'silver.fact_sales', count(*), coalesce(sum(net_amount), 0) FROM booked_lines
    UNION ALL SELECT 'silver.fact_purchases', count(*), coalesce(sum(total_cost), 0)
              FROM booked_purchases
) report(tbl, n, control_total)
