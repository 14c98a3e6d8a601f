WITH movements(product_id, full_date, received, issued) AS (
    SELECT product_id, actual_delivery::DATE, quantity, 0 FROM raw_purchases
    WHERE purchase_status = 'DELIVERED' AND quantity > 0
    UNION ALL
    SELECT product_id, sale_date::DATE, 0, quantity::BIGINT FROM raw_sales WHERE quantity <> 0
)
SELECT product_id, full_date, sum(received)::BIGINT AS received,
       sum(greatest(issued, 0))::BIGINT AS sold, sum(greatest(-issued, 0))::BIGINT AS returned,
       (sum(sum(received - issued)) OVER (PARTITION BY product_id ORDER BY full_date))::BIGINT
           AS balance
FROM movements
WHERE product_id IS NOT NULL AND full_date IS NOT NULL
GROUP BY product_id, full_date
