-- uses: request_log_load
SELECT month_start, borough, complaint_type, count(*) AS n FROM request_log_load GROUP BY ALL
