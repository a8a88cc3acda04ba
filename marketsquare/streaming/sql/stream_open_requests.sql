-- uses: current_requests
SELECT borough, complaint_type, count(*) AS n_open, min(created_at) AS oldest_created_at
FROM current_requests WHERE lower(status) <> 'closed' GROUP BY ALL
