-- uses: run_requests, finite_quotes
WITH latest AS (
    SELECT run_id, symbol, max({'quote_time': quote_time, 'tick_id': tick_id, 'price': price}) AS quote
    FROM run_requests JOIN finite_quotes USING (symbol)
    WHERE quote_time <= started_at AND published_at <= started_at
    GROUP BY ALL
)
SELECT run_id, symbol, quote.tick_id AS tick_id, quote.price AS price,
       (epoch_us(started_at) - epoch_us(quote.quote_time)) / 1e6 AS age_seconds
FROM run_requests LEFT JOIN latest USING (run_id, symbol)
