-- uses: run_requests, finite_quotes
SELECT run_id, symbol,
       CASE bar_interval WHEN '1d' THEN quote_time
                         WHEN '1wk' THEN date_trunc('week', quote_time)
                         ELSE date_trunc('month', quote_time)
       END::DATE AS bar_date,
       arg_max(price, (quote_time, tick_id)) AS close_price
FROM run_requests JOIN finite_quotes USING (symbol)
WHERE quote_time::DATE > day_before AND quote_time <= started_at AND bar_interval IN ('1d', '1wk', '1mo')
GROUP BY ALL
