-- uses: run_closes
SELECT run_id, trade_date, list(symbol ORDER BY symbol) AS symbols, list(close_price ORDER BY symbol) AS closes
FROM (SELECT DISTINCT run_id, trade_date FROM run_closes)
JOIN watchlist_symbols USING (run_id)
LEFT JOIN run_closes USING (run_id, symbol, trade_date)
GROUP BY ALL
