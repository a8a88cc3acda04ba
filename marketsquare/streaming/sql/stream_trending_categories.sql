-- uses: clean_rows
SELECT last_day, borough,
       row_number() OVER (PARTITION BY last_day, borough ORDER BY count(*) DESC, complaint_type) AS place,
       complaint_type, count(*) AS n
FROM (SELECT borough, complaint_type, created_at::DATE + unnest(range(7))::INT AS last_day FROM clean_rows)
GROUP BY last_day, borough, complaint_type QUALIFY place <= 3
