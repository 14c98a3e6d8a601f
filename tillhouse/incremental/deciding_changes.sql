-- The newest change of each order, with the order's number of distinct changes.
SELECT *, count(*) OVER (PARTITION BY order_id) AS change_count
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
