-- uses: clean_rows
WITH pairs AS (SELECT complaint_type, borough, count(*) AS n FROM clean_rows GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY complaint_type) AS share,
       share / (sum(n) OVER (PARTITION BY borough) / sum(n) OVER ()) AS lift,
       row_number() OVER (PARTITION BY complaint_type ORDER BY n DESC, borough) AS place
FROM pairs
