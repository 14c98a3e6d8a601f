-- The booked lines, with the loads that brought the line and its order.
SELECT *, if(ingested_at < TIMESTAMP '2025-06-01', 1, 2) AS line_load,
       if(order_ingested_at < TIMESTAMP '2025-06-01', 1, 2) AS order_load
FROM booked_lines
