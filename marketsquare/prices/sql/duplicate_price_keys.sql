-- uses: valid_prices
SELECT ticker, trade_date, count(*) AS n_rows, count(DISTINCT close_price) AS n_closes,
       min(close_price) AS low_close, max(close_price) AS high_close
FROM valid_prices GROUP BY ticker, trade_date HAVING count(*) > 1
