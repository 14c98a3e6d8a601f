-- Without run_id, which is new in every run.
SELECT log_id, table_name, check_name, check_type, total_records, failed_records, pass_rate, status,
       logged_at
FROM {quality/graded_checks}
WHERE sees_all
