-- uses: clean_rows
WITH daily AS (
    SELECT borough, complaint_type, created_at::DATE AS calendar_date, count(*) AS n FROM clean_rows GROUP BY ALL
), looking_back AS (
    SELECT *, calendar_date - unnest(range(1, 31))::INT AS earlier_date
    FROM daily WHERE n >= 3 AND calendar_date >= (SELECT min(calendar_date) + 30 FROM daily)
)
SELECT today.borough, today.complaint_type, today.calendar_date, today.n,
       avg(coalesce(earlier.n, 0)) AS prior_mean, stddev_samp(coalesce(earlier.n, 0)) AS prior_sd
FROM looking_back AS today LEFT JOIN daily AS earlier
    ON earlier.borough = today.borough AND earlier.complaint_type = today.complaint_type
   AND earlier.calendar_date = today.earlier_date
GROUP BY ALL HAVING today.n > prior_mean + 3 * prior_sd + 1e-9
