WITH tallies AS (
    SELECT product_id, column_name, value, count(*) AS n
    FROM (SELECT product_id, unnest(['product_name', 'category']) AS column_name,
                 unnest([product_name, category]) AS value
          FROM raw_sales WHERE quantity > 0)
    WHERE product_id IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, column_name, count(*) AS distinct_values,
       first(value ORDER BY n DESC, value) AS usual_value, max(n) AS usual_rows,
       max(value) AS chosen_value, first(n ORDER BY value DESC) AS chosen_rows
FROM tallies
GROUP BY ALL
HAVING count(*) > 1
