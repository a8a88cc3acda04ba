-- uses: price_file_records, missing_markers
WITH refused AS (
    SELECT file_path FROM price_file_records
    WHERE exact AND trade_date IS NULL AND date_text NOT IN (FROM missing_markers)
)
SELECT trade_date, ticker, close_price
FROM price_file_records ANTI JOIN refused USING (file_path)
WHERE exact AND trade_date IS NOT NULL AND close_price IS NOT NULL AND ticker IS NOT NULL
