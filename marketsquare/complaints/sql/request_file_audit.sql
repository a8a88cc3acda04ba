-- uses: request_file_records as log, timed_log
WITH headers AS (
    SELECT file_path, fields FROM csv_records WHERE folder = 'requests' AND record_no = 0
), files AS (
    SELECT file_path, nullif(array_to_string([
        name FOR name IN ['Created Date', 'Complaint Type', 'Borough', 'Status'] IF name NOT IN coalesce(fields, [])
    ], ','), '') AS absent_columns
    FROM request_files LEFT JOIN headers USING (file_path)
), records AS (
    SELECT file_path, is_clean,
           list_has_any([coalesce(text, '') FOR text IN [created_date, complaint_type, borough, status]],
                        (SELECT list(marker) FROM missing_markers)) AS is_incomplete
    FROM timed_log JOIN files USING (file_path) WHERE absent_columns IS NULL
)
SELECT file_path, absent_columns, count(*) FILTER (is_incomplete) AS n_incomplete,
       count(*) FILTER (NOT is_incomplete AND NOT is_clean) AS n_unreadable, count(*) FILTER (is_clean) AS n_kept
FROM files LEFT JOIN records USING (file_path) GROUP BY ALL
