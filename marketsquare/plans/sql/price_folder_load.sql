-- uses: price_file_records
SELECT trade_date, ticker, close_price
FROM price_file_records WHERE NOT exact AND trade_date IS NOT NULL AND close_price IS NOT NULL
