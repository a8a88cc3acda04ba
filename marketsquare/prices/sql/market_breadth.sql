-- uses: daily_metrics
WITH by_date AS (
    SELECT trade_date, count(*) AS n_tickers, count(*) FILTER (pct_change > 0) AS n_up,
           count(*) FILTER (pct_change < 0) AS n_down,
           count(*) FILTER (close_price / ma_30 - 1 > 1e-9) AS n_above_ma_30, median(pct_change) AS median_return
    FROM daily_metrics GROUP BY trade_date
)
SELECT *, 100 * coalesce(product(1 + median_return) OVER (ORDER BY trade_date), 1) AS index_level FROM by_date
