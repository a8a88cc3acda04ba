-- uses: daily_metrics
SELECT trade_date, if(pct_change > 0, 'gain', 'loss') AS side,
       row_number() OVER (PARTITION BY trade_date, pct_change > 0 ORDER BY abs(pct_change) DESC, ticker) AS place,
       ticker, close_price, pct_change
FROM daily_metrics WHERE pct_change <> 0 QUALIFY place <= 5
