-- uses: daily_metrics
WITH monthly AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(close_price, trade_date) AS last_close, stddev_samp(pct_change) * sqrt(252) AS volatility
    FROM daily_metrics GROUP BY ALL
), compared AS (
    SELECT this.ticker, this.month_start, this.last_close / previous.last_close - 1 AS month_return, this.volatility
    FROM monthly AS this LEFT JOIN monthly AS previous
        ON previous.ticker = this.ticker AND previous.month_start = this.month_start - INTERVAL 1 MONTH
)
SELECT *, CASE WHEN month_return IS NOT NULL THEN
    row_number() OVER (PARTITION BY month_start ORDER BY month_return DESC NULLS LAST, ticker)
END AS place
FROM compared
