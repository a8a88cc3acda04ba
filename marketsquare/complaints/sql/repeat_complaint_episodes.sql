-- uses: current_requests
WITH located AS (
    SELECT request_id, borough, upper(trim(address, E' \t\r\n')) AS address, complaint_type, created_at
    FROM current_requests WHERE current_requests.address NOT IN (FROM missing_markers)
), marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER matter + INTERVAL 24 HOURS, true) AS starts
    FROM located
    WINDOW matter AS (PARTITION BY borough, address, complaint_type ORDER BY created_at, request_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER matter AS episode
    FROM marked
    WINDOW matter AS (PARTITION BY borough, address, complaint_type ORDER BY created_at, request_id)
)
SELECT min(request_id) FILTER (starts) AS first_request_id, borough, address, complaint_type,
       min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_requests
FROM numbered GROUP BY borough, address, complaint_type, episode HAVING count(*) >= 2
