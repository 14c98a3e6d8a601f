WITH first_load AS (
    SELECT product_id, true AS known, max(product_name) AS product_name, max(category) AS category,
           ((sum(unit_price) * 200)::BIGINT + sign(sum(unit_price)) * count(unit_price))
               // (2 * count(unit_price)) * 0.01 AS list_price
    FROM raw_sales
    WHERE quantity > 0 AND ingested_at < TIMESTAMP '2025-06-01'
    GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY known NULLS LAST, now.product_id NULLS FIRST) AS product_key,
       now.product_id, now.product_name, now.category, now.list_price,
       CASE WHEN known IS NULL THEN 'inserted'
            WHEN now.product_name IS DISTINCT FROM was.product_name
              OR now.category IS DISTINCT FROM was.category
              OR now.list_price IS DISTINCT FROM was.list_price THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM {star/dim_product} now
LEFT JOIN first_load was ON now.product_id IS NOT DISTINCT FROM was.product_id
