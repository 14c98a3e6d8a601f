-- Each booked order with its store's details and the number and units of its booked lines.
SELECT store_key, store_id, store_name, region, total_amount,
       coalesce(lines, 0) AS lines, coalesce(units, 0) AS units
FROM booked_orders
LEFT JOIN (SELECT order_no, count(*) AS lines, sum(quantity) AS units
           FROM booked_lines GROUP BY ALL)
    USING (order_no)
JOIN {star/dim_store} USING (store_id)
