SELECT product_key, product_id, product_name, category,
       coalesce(subcategory, 'General') AS subcategory, 'BrandX' AS brand,
       (((price_sum * 200)::BIGINT + sign(price_sum) * prices) // (2 * prices) * 0.01)
           ::DECIMAL(18, 2) AS list_price,
       true AS is_active
FROM product_keys
LEFT JOIN (VALUES ('Electronics', 'Computers'), ('Accessories', 'Peripherals'),
                  ('Storage', 'Data Storage'), ('Networking', 'Infrastructure')
) ranges(category, subcategory) USING (category)
