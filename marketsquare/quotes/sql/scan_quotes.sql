-- uses: finite_quotes, watchlist_symbols
SELECT quote_time::DATE AS trade_date, symbol AS ticker, last(price ORDER BY quote_time, tick_id) AS close_price
FROM finite_quotes
WHERE symbol IN (SELECT symbol FROM watchlist_symbols)
  AND quote_time::DATE > (SELECT max(quote_time)::DATE - INTERVAL 3 MONTHS FROM quote_ticks)
GROUP BY ALL
