SELECT * FROM raw_orders
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
             order_status DESC NULLS LAST, payment_method DESC NULLS LAST,
             total_amount DESC NULLS LAST, currency DESC NULLS LAST, store_id DESC NULLS LAST,
             channel DESC NULLS LAST, source_system DESC NULLS LAST)
