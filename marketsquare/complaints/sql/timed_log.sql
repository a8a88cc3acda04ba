-- uses: missing_markers
-- The log with its two times read, and whether each row is clean.
WITH texts AS (
    SELECT DISTINCT written, trim(written, E' \t\r\n') AS bare
    FROM (SELECT unnest([created_date, closed_date]) AS written FROM log)
), times AS (
    SELECT written,
           CASE WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
                THEN try_strptime(bare, '%m/%d/%Y %I:%M:%S %p')
                WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                THEN try_strptime(replace(bare, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS moment
    FROM texts
)
SELECT log.*, created.moment AS created_at, closed.moment AS closed_at,
       created.moment IS NOT NULL
       AND coalesce(complaint_type, '') NOT IN (FROM missing_markers)
       AND coalesce(borough, '') NOT IN (FROM missing_markers)
       AND coalesce(status, '') NOT IN (FROM missing_markers) AS is_clean
FROM log
LEFT JOIN times AS created ON created.written = created_date
LEFT JOIN times AS closed ON closed.written = closed_date
