-- uses: request_file_records as log, timed_log
SELECT created_at, complaint_type, borough, status, date_trunc('month', created_at)::DATE AS month_start
FROM timed_log WHERE is_clean
