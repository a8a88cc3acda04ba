-- uses: daily_metrics
WITH RECURSIVE passes(ticker, pass_no, remaining) AS (
    SELECT ticker, 0, list(pct_change) FROM daily_metrics WHERE row_no > 1 GROUP BY ticker HAVING count(*) >= 2
    UNION ALL
    SELECT ticker, pass_no + 1, kept
    FROM (
        SELECT *, [change FOR change IN remaining IF abs(change - mean) <= 3 * deviation + 1e-12] AS kept
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation FROM passes)
    )
    WHERE len(kept) < len(remaining)
)
SELECT ticker, max(len(remaining)) AS n_returns, n_returns - min(len(remaining)) AS n_removed,
       max(pass_no)::BIGINT AS n_rounds,
       arg_min(list_stddev_samp(remaining), pass_no) * sqrt(252) AS raw_volatility,
       arg_max(list_stddev_samp(remaining), pass_no) * sqrt(252) AS clipped_volatility
FROM passes GROUP BY ticker
