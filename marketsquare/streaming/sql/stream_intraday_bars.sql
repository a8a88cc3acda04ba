-- uses: finite_quotes
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, quote_time) AS window_start,
       first(price ORDER BY quote_time, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY quote_time, tick_id) AS close_price, count(*) AS n_quotes
FROM finite_quotes WHERE price > 0 AND published_at <= quote_time + INTERVAL 10 MINUTES
GROUP BY ALL
