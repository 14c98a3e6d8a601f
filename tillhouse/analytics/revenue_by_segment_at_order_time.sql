SELECT date_trunc('month', order_date)::DATE AS order_month, customer_segment,
       count(*) AS total_orders, count(DISTINCT header.customer_id) AS customers,
       sum(total_amount)::DECIMAL(18, 2) AS total_amount
FROM booked_orders header
ASOF LEFT JOIN {incremental/counted_profiles} profile
    ON header.customer_id = profile.customer_id AND order_date >= effective_at
GROUP BY ALL
