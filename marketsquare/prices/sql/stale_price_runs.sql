-- uses: daily_metrics
WITH islands AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY ticker, close_price ORDER BY trade_date) AS island,
           max(trade_date) OVER (PARTITION BY ticker) AS series_end
    FROM daily_metrics
)
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_rows, close_price,
       max(trade_date) = max(series_end) AS ongoing
FROM islands GROUP BY ticker, close_price, island HAVING count(*) >= 5
