-- uses: clean_rows
WITH parts AS (
    SELECT complaint_type, month(created_at)::INT AS m, isodow(created_at)::INT AS d, hour(created_at)::INT AS h,
           (m IN (6, 7, 8))::INT AS summer
    FROM clean_rows
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY complaint_type, m) AS n_m,
           count(*) OVER (PARTITION BY complaint_type, d) AS n_d,
           count(*) OVER (PARTITION BY complaint_type, h) AS n_h
    FROM parts
)
SELECT complaint_type, count(*) AS n, avg(summer) AS summer_share,
       avg(summer) / (SELECT nullif(avg(summer), 0) FROM parts) AS summer_lift,
       first(m ORDER BY n_m DESC, m) AS peak_month, first(d ORDER BY n_d DESC, d) AS peak_weekday,
       first(h ORDER BY n_h DESC, h) AS peak_hour
FROM counted GROUP BY complaint_type
