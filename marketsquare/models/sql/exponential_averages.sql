-- uses: daily_closes
SELECT ticker, trade_date, close_price,
       list_reduce(so_far, lambda average, price: average + (price - average) * 2 / 11) AS ema_10,
       list_reduce(so_far, lambda average, price: average + (price - average) * 2 / 31) AS ema_30
FROM (SELECT *, list(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS so_far FROM daily_closes)
