-- uses: daily_metrics
WITH judged AS (
    SELECT *, stddev_samp(pct_change) OVER (
        PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
    ) AS prior_sd
    FROM daily_metrics
)
SELECT ticker, trade_date, pct_change, prior_sd, pct_change / prior_sd AS score
FROM judged WHERE row_no >= 12 AND prior_sd > 1e-9 AND abs(pct_change) > 4 * prior_sd
