-- uses: clean_rows
SELECT row_number() OVER (ORDER BY count(*) DESC, complaint_type) AS place, complaint_type, count(*) AS n
FROM clean_rows GROUP BY complaint_type QUALIFY place <= 5
