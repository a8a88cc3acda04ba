-- uses: watchlist_symbols, lookback_months
-- A run's period covers the dates after day_before, which is null for a mistyped lookback.
SELECT run_id, symbol, started_at, coalesce(bar_interval, '1d') AS bar_interval,
       CASE WHEN known.lookback = 'max' THEN DATE '-infinity'
            ELSE (started_at::DATE - to_months(n_months))::DATE
       END AS day_before
FROM watchlist_symbols JOIN fetch_runs USING (run_id)
LEFT JOIN lookback_months AS known ON known.lookback = coalesce(fetch_runs.lookback, '3mo')
