-- uses: price_file_records, missing_markers
SELECT file_path, record_no,
       CASE WHEN coalesce(date_text, '') IN (FROM missing_markers) THEN 'missing_date'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN coalesce(close_text, '') IN (FROM missing_markers) THEN 'missing_close'
            ELSE 'bad_close'
       END AS reason,
       date_text, ticker, close_text
FROM price_file_records WHERE NOT exact AND (trade_date IS NULL OR close_price IS NULL)
