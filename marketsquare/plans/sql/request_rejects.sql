-- uses: service_requests as log, timed_log
WITH faulty AS (
    SELECT *, CASE WHEN coalesce(created_date, '') IN (FROM missing_markers) THEN 'missing_created_date'
                   WHEN coalesce(complaint_type, '') IN (FROM missing_markers) THEN 'missing_complaint_type'
                   WHEN coalesce(borough, '') IN (FROM missing_markers) THEN 'missing_borough'
                   WHEN coalesce(status, '') IN (FROM missing_markers) THEN 'missing_status'
                   ELSE 'bad_created_date'
              END AS reason
    FROM timed_log WHERE NOT is_clean
)
SELECT request_id, exported_at, reason,
       CASE reason WHEN 'missing_complaint_type' THEN complaint_type
                   WHEN 'missing_borough' THEN borough
                   WHEN 'missing_status' THEN status
                   ELSE created_date
       END AS bad_value
FROM faulty
