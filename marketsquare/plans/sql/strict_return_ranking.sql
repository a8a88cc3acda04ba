-- uses: scan_prices_strict
WITH series AS (
    SELECT ticker, list(close_price ORDER BY trade_date, close_price) AS closes FROM scan_prices_strict GROUP BY ticker
)
SELECT ticker, len(closes) AS n_rows, closes[-1] / nullif(closes[1], 0) - 1 AS total_return,
       row_number() OVER (ORDER BY total_return DESC NULLS LAST, ticker) AS place
FROM series WHERE len(closes) >= 2
