-- uses: finite_quotes
SELECT symbol AS ticker, quote_time::DATE AS trade_date, last(price ORDER BY quote_time, tick_id) AS feed_close
FROM finite_quotes WHERE price > 0 GROUP BY ALL
