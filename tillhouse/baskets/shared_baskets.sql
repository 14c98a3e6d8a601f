-- Every two products that share a basket, in both directions.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
