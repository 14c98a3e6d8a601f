WITH openings AS (
    SELECT * FROM {incremental/counted_profiles}
    QUALIFY [customer_name, city, country, customer_segment] IS DISTINCT FROM
            lag([customer_name, city, country, customer_segment])
                OVER (PARTITION BY customer_id ORDER BY effective_at)
)
SELECT customer_id, (row_number() OVER versions)::INTEGER AS version_no,
       customer_name, city, country, customer_segment, effective_at AS valid_from,
       coalesce(strftime(lead(effective_at) OVER versions, '%Y-%m-%d %H:%M:%S'),
                '9999-12-31 00:00:00') AS valid_to,
       lead(effective_at) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY customer_id ORDER BY effective_at)
