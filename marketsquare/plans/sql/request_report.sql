-- uses: request_log_load
WITH counts AS (
    SELECT 'category' AS section, 'all' AS scope, complaint_type AS label, count(*) AS n
    FROM request_log_load GROUP BY 3
    UNION ALL
    SELECT 'month', 'all', strftime(created_at, '%Y-%m'), count(*) FROM request_log_load GROUP BY 3
    UNION ALL
    SELECT 'borough', 'all', borough, count(*) FROM request_log_load GROUP BY 3
    UNION ALL
    SELECT 'borough_category', borough, complaint_type, count(*) FROM request_log_load GROUP BY 2, 3
)
SELECT *, row_number() OVER (PARTITION BY section, scope ORDER BY if(section = 'month', 0, n) DESC, label) AS place
FROM counts
QUALIFY place <= CASE section WHEN 'category' THEN 5 WHEN 'borough_category' THEN 3 ELSE place END
