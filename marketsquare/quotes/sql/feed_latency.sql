WITH quotes AS (
    SELECT quote_time, epoch(published_at - quote_time) AS delay, count(*) AS deliveries
    FROM quote_ticks GROUP BY tick_id, quote_time, published_at
)
SELECT quote_time::DATE AS trade_date, count(*) AS n_quotes, count(*) FILTER (deliveries > 1) AS n_redelivered,
       count(*) FILTER (delay > 600) AS n_late, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM quotes GROUP BY ALL
