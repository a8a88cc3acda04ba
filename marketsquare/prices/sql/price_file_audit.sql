-- uses: csv_records, price_file_records
WITH headers AS (
    SELECT file_path, [lower(trim(name, E' \t\r\n')) FOR name IN fields] AS names
    FROM csv_records WHERE folder = 'prices' AND record_no = 0
), lacking AS (
    SELECT file_path, [name FOR name IN ['Date', 'Ticker', 'Close'] IF lower(name) NOT IN names] AS absent
    FROM headers
), counts AS (
    SELECT file_path, count(*) AS records, count(*) FILTER (trade_date NOTNULL AND close_price NOTNULL) AS kept
    FROM price_file_records WHERE NOT exact GROUP BY file_path
)
SELECT file_path,
       CASE WHEN file_path LIKE '%/%' OR lower(file_path) NOT LIKE '%.csv' THEN 'ignored'
            WHEN absent IS NULL THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns'
            ELSE 'loaded'
       END AS verdict,
       CASE WHEN verdict = 'missing_columns' THEN array_to_string(absent, ',') END AS absent_columns,
       CASE WHEN verdict = 'loaded' THEN coalesce(records, 0) END AS n_records,
       CASE WHEN verdict = 'loaded' THEN coalesce(kept, 0) END AS n_kept
FROM price_files LEFT JOIN lacking USING (file_path) LEFT JOIN counts USING (file_path)
