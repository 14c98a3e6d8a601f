SELECT supplier_key, supplier_id, supplier_name,
       ['GB', 'DE', 'FR', 'US'][id_hash % 4 + 1] AS country,
       ['Net30', 'Net60', 'Net90'][id_hash % 3 + 1] AS payment_terms, true AS is_active
FROM supplier_keys
