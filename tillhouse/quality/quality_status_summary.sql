SELECT status, count(*) AS n FROM {quality/quality_log} GROUP BY ALL
