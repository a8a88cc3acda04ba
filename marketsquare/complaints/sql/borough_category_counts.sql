-- uses: clean_rows
SELECT borough, complaint_type, count(*) AS n FROM clean_rows GROUP BY ALL ORDER BY borough, n DESC, complaint_type
