-- uses: current_requests
SELECT request_id, created_at, closed_at, complaint_type, borough, status, exported_at, n_exports FROM current_requests
