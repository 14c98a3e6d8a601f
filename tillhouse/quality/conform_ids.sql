WITH spelt(tbl, id_column, raw_id) AS (
    SELECT 'orders', name, value FROM (UNPIVOT raw_orders ON order_id, customer_id, store_id)
    UNION ALL
    SELECT 'sales', name, value FROM (UNPIVOT raw_sales ON order_id, product_id, store_id)
    UNION ALL
    SELECT 'purchases', name, value
    FROM (UNPIVOT raw_purchases ON product_id, store_id, supplier_id)
),
counted AS (
    SELECT id_column, raw_id, count(*) AS all_rows,
           count(*) FILTER (tbl = 'orders') AS order_rows,
           count(*) FILTER (tbl = 'sales') AS sales_rows,
           count(*) FILTER (tbl = 'purchases') AS purchase_rows,
           translate(trim(raw_id, ' ' || chr(9) || chr(160)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM spelt GROUP BY id_column, raw_id
)
SELECT id_column, raw_id,
       first(raw_id) OVER (
           PARTITION BY id_column, plain ORDER BY raw_id = plain DESC, all_rows DESC, raw_id
       ) AS conformed_id,
       order_rows, sales_rows, purchase_rows
FROM counted
WHERE plain <> ''
QUALIFY raw_id <> conformed_id
