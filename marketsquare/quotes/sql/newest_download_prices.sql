-- uses: download_bars
SELECT trade_date, ticker, close_price, download_id
FROM download_bars WHERE is_newest AND trade_date IS NOT NULL AND close_price IS NOT NULL
