-- uses: valid_prices, newest_download_prices
SELECT * FROM valid_prices WHERE ticker <> '' AND ticker NOT IN (SELECT ticker FROM download_bars)
UNION ALL
SELECT trade_date, ticker, close_price FROM newest_download_prices
