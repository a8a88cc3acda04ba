-- Every record of both folders as a list of unquoted fields. The header is record 0.
WITH files AS (
    SELECT 'prices' AS folder, file_path, file_text FROM price_files
    UNION ALL
    SELECT 'requests', file_path, file_text FROM request_files
), split AS (
    SELECT folder, file_path,
           regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM files
), numbered AS (
    SELECT folder, file_path, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM split
)
SELECT folder, file_path, record_no,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
FROM numbered
