SELECT * EXCLUDE (ingested_at), NULL::BIGINT AS change_id
FROM {incremental/orders_deduplicate} ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, changed_at, ingested_at, change_count)
FROM {incremental/deciding_changes}
WHERE change_type <> 'DELETE'
