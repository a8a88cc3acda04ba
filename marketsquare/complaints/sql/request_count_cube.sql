-- uses: clean_rows
SELECT borough, complaint_type, strftime(created_at, '%Y-%m') AS month_label, count(*) AS n
FROM clean_rows GROUP BY CUBE (borough, complaint_type, month_label) HAVING count(*) > 0
