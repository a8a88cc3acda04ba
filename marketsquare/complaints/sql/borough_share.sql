-- uses: clean_rows
SELECT borough, count(*) AS n, count(*) / (SELECT count(*) FROM clean_rows) AS share,
       row_number() OVER (ORDER BY count(*) DESC, borough) AS place
FROM clean_rows GROUP BY borough
