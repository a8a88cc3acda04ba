-- uses: service_requests as log, timed_log
SELECT *, CASE WHEN closed_at >= created_at THEN epoch(closed_at - created_at) / 3600 END AS duration,
       dense_rank() OVER (PARTITION BY request_id ORDER BY exported_at) AS n_exports
FROM timed_log
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY exported_at DESC) = 1 AND is_clean
