-- Without run_id, which is new in every run.
SELECT logged_at, table_name, check_name, total_records, failed_records, pass_rate, status,
       (pass_rate - lag(pass_rate) OVER (PARTITION BY log_id ORDER BY logged_at))::DECIMAL(8, 4)
           AS pass_rate_change
FROM {quality/graded_checks}
WHERE NOT sees_all
