-- uses: ticker_summary
SELECT ticker, total_return, row_number() OVER (ORDER BY total_return DESC NULLS LAST, ticker NULLS LAST) AS place
FROM ticker_summary
