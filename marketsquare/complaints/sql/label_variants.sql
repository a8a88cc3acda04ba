-- uses: clean_rows
WITH spellings AS (
    SELECT column_name, label, count(*) AS n
    FROM (
        SELECT unnest(['complaint_type', 'borough', 'status']) AS column_name,
               unnest([complaint_type, borough, status]) AS label
        FROM clean_rows
    )
    GROUP BY ALL
)
SELECT *, first_value(label) OVER (alike ORDER BY n DESC, label) AS usual_label,
       sum(n) OVER alike::BIGINT AS n_all_spellings
FROM spellings
WINDOW alike AS (PARTITION BY column_name, upper(trim(label, E' \t\r\n')))
QUALIFY label <> usual_label
