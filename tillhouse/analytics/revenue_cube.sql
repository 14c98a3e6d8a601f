SELECT grouping(sale_month, category, channel)::INTEGER AS rollup_id, sale_month, category, channel,
       count(DISTINCT order_no) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(net_amount)::DECIMAL(18, 2) AS net_revenue
FROM (
    SELECT date_trunc('month', sale_day)::DATE AS sale_month, product.category, channel, order_no,
           quantity, net_amount
    FROM booked_lines JOIN sold_products product USING (product_id)
)
GROUP BY CUBE (sale_month, category, channel)
HAVING count(*) > 0
