WITH RECURSIVE
edges AS MATERIALIZED (
    SELECT product_a, product_b,
           pair_baskets / sum(pair_baskets) OVER (PARTITION BY product_a) AS share
    FROM {baskets/shared_baskets}
),
nodes AS MATERIALIZED (
    SELECT product_a AS product_id, count(*) AS partners, count(*) OVER () AS n
    FROM edges GROUP BY product_a
),
scores(step, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, product_b, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN edges ON product_id = product_a
    WHERE step < 20
    GROUP BY step, product_b, n
)
SELECT product_id, partners, score FROM scores JOIN nodes USING (product_id) WHERE step = 20
