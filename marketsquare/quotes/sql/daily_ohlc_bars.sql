-- uses: finite_quotes
SELECT symbol, quote_time::DATE AS bar_date, first(price ORDER BY quote_time, tick_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY quote_time, tick_id) AS close_price,
       count(*) AS n_quotes, coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
       sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM finite_quotes WHERE price > 0 GROUP BY symbol, bar_date
