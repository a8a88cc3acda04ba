-- uses: daily_metrics
WITH pairs AS (
    SELECT own.ticker, own.pct_change AS y, market.pct_change AS x
    FROM daily_metrics AS own JOIN daily_metrics AS market USING (trade_date)
    WHERE market.ticker = 'ZQIDX' AND own.pct_change IS NOT NULL AND market.pct_change IS NOT NULL
)
SELECT ticker, count(*) AS n_days,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
       stddev_samp(y - x) * sqrt(252) AS tracking_error
FROM pairs GROUP BY ticker HAVING count(*) >= 30
