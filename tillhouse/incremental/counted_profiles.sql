-- One profile per customer and effective time.
SELECT * FROM customer_profiles
WHERE customer_id IS NOT NULL AND effective_at IS NOT NULL
QUALIFY profile_id = max(profile_id) OVER (PARTITION BY customer_id, effective_at)
