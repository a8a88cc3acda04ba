-- uses: current_requests
SELECT borough, complaint_type, count(*) AS n_requests, count(duration) AS n_timed, avg(duration) AS mean_hours,
       quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM current_requests GROUP BY ALL
