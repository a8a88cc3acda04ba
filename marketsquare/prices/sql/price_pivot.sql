-- uses: valid_prices
WITH cells AS (SELECT ticker, trade_date, count(*) AS n, min(close_price) AS price FROM valid_prices GROUP BY ALL)
SELECT trade_date,
       min(price) FILTER (ticker = 'ZQBNK' AND n = 1) AS zqbnk,
       min(price) FILTER (ticker = 'ZQIDX' AND n = 1) AS zqidx,
       min(price) FILTER (ticker = 'ZQTEC' AND n = 1) AS zqtec,
       count(*) FILTER (ticker IN ('ZQBNK', 'ZQIDX', 'ZQTEC') AND n > 1) AS n_refused
FROM cells GROUP BY trade_date
