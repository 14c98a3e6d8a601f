WITH counts AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL)
SELECT product_a, product_b, pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets / a.baskets AS confidence_ab, pair_baskets / b.baskets AS confidence_ba,
       pair_baskets * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.baskets * b.baskets)
           AS lift
FROM {baskets/shared_baskets}
JOIN counts a ON a.product_id = product_a
JOIN counts b ON b.product_id = product_b
WHERE product_a < product_b AND pair_baskets >= 3
