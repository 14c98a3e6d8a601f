SELECT store_key, store_id, 'Store ' || store_id AS store_name,
       ['London', 'Manchester', 'Birmingham', 'Leeds', 'Glasgow', 'Liverpool', 'Bristol',
        'Sheffield', 'Edinburgh', 'Cardiff'][id_hash % 10 + 1] AS city,
       ['North', 'South', 'East', 'West'][id_hash % 4 + 1] AS region, 'GB' AS country,
       ['Flagship', 'Standard'][id_hash % 2 + 1] AS store_type
FROM store_keys
