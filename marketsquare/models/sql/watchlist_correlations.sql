-- uses: watchlist_symbols, daily_metrics
WITH pairs AS (
    SELECT a.symbol AS ticker_a, b.symbol AS ticker_b, count(*) AS n_runs
    FROM watchlist_symbols AS a JOIN watchlist_symbols AS b ON a.run_id = b.run_id AND a.symbol < b.symbol
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, n_runs, count(*) AS n_days,
       CASE WHEN min(a.pct_change) < max(a.pct_change) AND min(b.pct_change) < max(b.pct_change)
            THEN corr(a.pct_change, b.pct_change)
       END AS correlation
FROM pairs
JOIN daily_metrics AS a ON a.ticker = ticker_a AND a.row_no > 1
JOIN daily_metrics AS b ON b.ticker = ticker_b AND b.row_no > 1 AND b.trade_date = a.trade_date
GROUP BY ALL HAVING count(*) >= 30
