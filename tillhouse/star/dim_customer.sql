SELECT customer_key, customer_id, 'Customer ' || customer_id AS customer_name,
       ['London', 'Manchester', 'Birmingham', 'Leeds', 'Glasgow', 'Liverpool', 'Bristol',
        'Sheffield', 'Edinburgh', 'Cardiff'][id_hash % 10 + 1] AS city,
       'GB' AS country, ['Premium', 'Standard', 'Basic'][id_hash % 3 + 1] AS customer_segment,
       first_order_date, TIMESTAMP '2025-06-30 12:00:00' AS valid_from,
       '9999-12-31 00:00:00' AS valid_to, true AS is_current
FROM customer_keys
JOIN (SELECT customer_id, min(order_date)::DATE AS first_order_date
      FROM passing_orders GROUP BY ALL)
    USING (customer_id)
