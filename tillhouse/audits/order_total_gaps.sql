WITH compared AS (
    SELECT header.order_id, header.store_id, header.total_amount, count(line.sale_id) AS line_count,
           coalesce(sum(line.net_amount), 0)::DECIMAL(18, 2) AS lines_amount
    FROM booked_orders header LEFT JOIN booked_lines line USING (order_no)
    GROUP BY header.order_no, header.order_id, header.store_id, header.total_amount
)
SELECT *, (total_amount - lines_amount)::DECIMAL(18, 2) AS gap
FROM compared
WHERE total_amount <> lines_amount
