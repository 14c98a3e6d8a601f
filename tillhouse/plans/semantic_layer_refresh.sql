SELECT 'semantic.mv_' || mart AS tbl, n, coalesce(control, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'daily_sales_summary', count(*), sum(net_revenue) FROM {marts/daily_sales_summary}
    UNION ALL
    SELECT 'monthly_revenue', count(*), sum(net_revenue) FROM {marts/monthly_revenue}
    UNION ALL
    SELECT 'customer_lifetime_value', count(*), sum(total_spend)
    FROM {marts/customer_lifetime_value}
    UNION ALL
    SELECT 'top_products', count(*), sum(total_revenue) FROM {marts/top_products}
    UNION ALL
    SELECT 'store_performance', count(*), sum(total_revenue) FROM {marts/store_performance}
    UNION ALL
    SELECT 'supplier_performance', count(*), sum(total_spend) FROM {marts/supplier_performance}
    UNION ALL
    SELECT 'sales_vs_purchases', count(*), sum(gross_margin) FROM {marts/sales_vs_purchases}
) report(mart, n, control)
