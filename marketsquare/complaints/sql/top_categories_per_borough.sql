-- uses: clean_rows
SELECT borough, row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, complaint_type) AS place,
       complaint_type, count(*) AS n
FROM clean_rows GROUP BY borough, complaint_type QUALIFY place <= 3
