SELECT order_id, change_id, changed_at, customer_id, order_status, total_amount, store_id,
       change_count
FROM {incremental/deciding_changes}
WHERE change_type <> 'DELETE'
