-- Unit by unit: the k-th unit sold of a product is paired with its k-th unit received.
WITH sold AS MATERIALIZED (
    SELECT sale_id, product_id, sale_date, quantity,
           row_number() OVER (ORDER BY sale_date, sale_id, quantity) AS line_no
    FROM raw_sales WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0
),
units_sold AS (
    SELECT line_no, product_id, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS k
    FROM (SELECT *, unnest(range(quantity)) FROM sold)
),
units_received AS (
    SELECT product_id, unit_cost,
           row_number() OVER (PARTITION BY product_id
                              ORDER BY actual_delivery, purchase_id, unit_cost) AS k
    FROM (SELECT *, unnest(range(quantity)) FROM raw_purchases)
    WHERE purchase_status = 'DELIVERED' AND actual_delivery IS NOT NULL AND unit_cost >= 0
)
SELECT sale_id, product_id, sale_date, quantity, costed_quantity, cost
FROM sold JOIN (
    SELECT line_no, count(unit_cost) AS costed_quantity,
           coalesce(sum(unit_cost), 0)::DECIMAL(18, 2) AS cost
    FROM units_sold LEFT JOIN units_received USING (product_id, k)
    GROUP BY line_no
) USING (line_no)
