-- uses: valid_prices, lookback_months
SELECT ticker, lookback, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CASE WHEN count(*) >= 2 THEN
           last(close_price ORDER BY trade_date, close_price)
           / nullif(first(close_price ORDER BY trade_date, close_price), 0) - 1
       END AS total_return
FROM (SELECT *, max(trade_date) OVER () AS as_of FROM valid_prices)
JOIN lookback_months ON n_months IS NULL OR trade_date > as_of - to_months(n_months)
GROUP BY ticker, lookback
