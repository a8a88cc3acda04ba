-- uses: csv_records
SELECT file_path,
       record.fields[list_position(header.fields, 'Created Date')] AS created_date,
       NULL::VARCHAR AS closed_date,
       record.fields[list_position(header.fields, 'Complaint Type')] AS complaint_type,
       record.fields[list_position(header.fields, 'Borough')] AS borough,
       record.fields[list_position(header.fields, 'Status')] AS status
FROM csv_records AS record JOIN csv_records AS header USING (folder, file_path)
WHERE folder = 'requests' AND header.record_no = 0 AND record.record_no > 0
