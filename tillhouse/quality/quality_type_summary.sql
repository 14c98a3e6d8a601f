SELECT check_type, status, count(*) AS checks FROM {quality/quality_log} GROUP BY ALL ORDER BY ALL
