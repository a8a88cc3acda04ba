-- uses: finite_quotes
SELECT symbol, bar_interval, date_trunc(unit, quote_time)::DATE AS bar_date,
       last(price ORDER BY quote_time, tick_id) AS close_price, count(*) AS n_quotes
FROM (
    SELECT *, unnest(['1d', '1wk', '1mo']) AS bar_interval, unnest(['day', 'week', 'month']) AS unit
    FROM finite_quotes
)
GROUP BY ALL
