WITH RECURSIVE
sizes AS (SELECT count(DISTINCT order_id) AS n FROM basket_items),
bundles(products, holders) AS (
    SELECT [product_id], list(order_id) FROM basket_items GROUP BY product_id
    UNION ALL
    SELECT list_append(products, product_id), list(order_id)
    FROM (SELECT products, unnest(holders) AS order_id FROM bundles)
    JOIN basket_items USING (order_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id
    HAVING count(*) >= 5 AND count(*) * 2000 >= (FROM sizes)
)
SELECT products, len(products)::INTEGER AS set_size, len(holders) AS baskets,
       len(holders) / (FROM sizes) AS support
FROM bundles
WHERE len(products) > 1
