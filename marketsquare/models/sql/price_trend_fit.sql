-- uses: daily_closes
WITH points AS (
    SELECT *, (trade_date - min(trade_date) OVER (PARTITION BY ticker)) / 365.25 AS x, ln(close_price) AS y
    FROM daily_closes
)
SELECT ticker, count(*) AS n_rows, if(count(DISTINCT close_price) = 1, 0, regr_slope(y, x)) AS growth_rate,
       exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS trend_close,
       arg_max(close_price, trade_date) / trend_close AS close_to_trend,
       CASE WHEN count(DISTINCT close_price) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY ticker HAVING count(*) >= 30
