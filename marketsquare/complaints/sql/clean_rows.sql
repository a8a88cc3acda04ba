-- uses: service_requests as log, timed_log
SELECT * FROM timed_log WHERE is_clean
