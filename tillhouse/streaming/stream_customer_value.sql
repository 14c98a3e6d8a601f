SELECT customer_id, total_orders, total_spend, first_purchase_date, last_purchase_date, ltv_tier
FROM {marts/customer_lifetime_value}
