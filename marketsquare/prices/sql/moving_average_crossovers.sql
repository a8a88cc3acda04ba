-- uses: daily_metrics
WITH sides AS (
    SELECT ticker, trade_date,
           CASE WHEN abs(ma_10 - ma_30) > 1e-9 * ma_30 THEN if(ma_10 > ma_30, 'up', 'down') END AS side, ma_10, ma_30,
           lead(close_price, 5) OVER (PARTITION BY ticker ORDER BY trade_date) / close_price - 1 AS next_return_5d
    FROM daily_metrics
)
SELECT * FROM sides WHERE side IS NOT NULL
QUALIFY side <> lag(side) OVER (PARTITION BY ticker ORDER BY trade_date)
