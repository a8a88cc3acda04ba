-- uses: run_requests, finite_quotes
SELECT run_id, symbol,
       CASE WHEN day_before IS NULL THEN 'bad_lookback'
            WHEN symbol NOT IN (SELECT symbol FROM finite_quotes) THEN 'unknown_symbol'
            ELSE 'no_data_in_period'
       END AS reason
FROM run_requests AS request
ANTI JOIN finite_quotes AS quote
    ON quote.symbol = request.symbol AND quote_time::DATE > day_before AND quote_time <= started_at
