-- Terms that the job definitions share, at the default run time.
WITH
passing_orders AS (
    SELECT * FROM raw_orders
    WHERE order_status IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED')
      AND order_date <= TIMESTAMP '2025-06-30 12:00:00'
      AND total_amount >= 0
      AND customer_id IS NOT NULL
),
-- The rows of the orders fact. Each copy of an order is an order of its own.
booked_orders AS MATERIALIZED (
    SELECT *, row_number() OVER () AS order_no FROM passing_orders WHERE store_id IS NOT NULL
),
-- The rows of the sales fact.
booked_lines AS (
    SELECT line.*, header.order_no, header.customer_id, header.channel, header.payment_method,
           header.total_amount, header.ingested_at AS order_ingested_at,
           line.sale_date::DATE AS sale_day
    FROM raw_sales line
    JOIN booked_orders header USING (order_id)
    WHERE line.quantity > 0 AND line.net_amount >= 0
      AND line.product_id IS NOT NULL AND line.store_id IS NOT NULL
),
sold_products AS (
    SELECT product_id, max(product_name) AS product_name, max(category) AS category,
           sum(unit_price) AS price_sum, count(unit_price) AS prices
    FROM raw_sales WHERE quantity > 0 GROUP BY product_id
),
known_stores AS (
    SELECT DISTINCT store_id
    FROM (SELECT store_id FROM raw_orders UNION ALL SELECT store_id FROM raw_sales)
    WHERE store_id IS NOT NULL
),
-- The rows of the purchases fact.
booked_purchases AS (
    SELECT *, (actual_delivery::DATE - purchase_date::DATE)::INTEGER AS delivery_days
    FROM raw_purchases
    WHERE purchase_status IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED')
      AND supplier_id IS NOT NULL AND total_cost >= 0
      AND product_id IN (SELECT product_id FROM sold_products)
      AND store_id IN (SELECT store_id FROM known_stores)
),
-- Surrogate keys follow the order of the ids. Placeholder labels are picked by id_hash.
customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key,
           ('0x' || left(md5(customer_id), 8))::BIGINT AS id_hash
    FROM passing_orders GROUP BY customer_id
),
product_keys AS (
    SELECT *, row_number() OVER (ORDER BY product_id NULLS FIRST) AS product_key FROM sold_products
),
supplier_keys AS (
    SELECT supplier_id, max(supplier_name) AS supplier_name,
           row_number() OVER (ORDER BY supplier_id) AS supplier_key,
           ('0x' || left(md5(supplier_id), 8))::BIGINT AS id_hash
    FROM raw_purchases WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
store_keys AS (
    SELECT store_id, row_number() OVER (ORDER BY store_id) AS store_key,
           ('0x' || left(md5(store_id), 8))::BIGINT AS id_hash
    FROM known_stores
),
calendar_days AS (
    SELECT DATE '2025-06-30' - ago::INTEGER AS full_date FROM range(730) AS days(ago)
),
value_tiers(ltv_tier, from_spend) AS (
    VALUES ('Gold', 5000), ('Silver', 2000), ('Bronze', 500), ('Standard', 0)
),
basket_items AS (
    SELECT DISTINCT order_id, product_id FROM raw_sales
    WHERE quantity > 0 AND net_amount >= 0 AND product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM booked_orders)
)
