WITH RECURSIVE
linked AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM {baskets/basket_pairs}
    WHERE pair_baskets * 20 >= greatest(baskets_a, baskets_b)
),
reach(origin, product_id) AS (
    SELECT product_id, product_id FROM basket_items
    UNION
    SELECT origin, partner FROM reach JOIN linked USING (product_id)
)
SELECT origin AS product_id, min(product_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE partner = origin) AS links
FROM reach
GROUP BY origin
