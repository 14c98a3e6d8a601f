SELECT order_id, sale_id, product_id, net_amount, line.ingested_at AS sale_ingested_at,
       customer_id, channel, header.ingested_at AS order_ingested_at
FROM raw_sales line JOIN raw_orders header USING (order_id)
WHERE line.ingested_at BETWEEN header.ingested_at - INTERVAL 24 HOURS
                           AND header.ingested_at + INTERVAL 24 HOURS
