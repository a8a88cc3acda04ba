-- uses: clean_rows
SELECT complaint_type, count(*) AS n FROM clean_rows GROUP BY ALL ORDER BY n DESC, complaint_type
