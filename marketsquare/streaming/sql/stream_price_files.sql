-- uses: price_file_records
SELECT ticker, count(DISTINCT file_path) AS n_files, count(*) AS n_rows, min(trade_date) AS first_date,
       max(trade_date) AS last_date, last(close_price ORDER BY trade_date, close_price) AS last_close,
       CASE WHEN count(*) >= 2 THEN last_close / nullif(first(close_price ORDER BY trade_date, close_price), 0) - 1
       END AS total_return
FROM price_file_records WHERE NOT exact AND trade_date IS NOT NULL AND close_price IS NOT NULL
GROUP BY ticker
