-- uses: series_summary
-- The summary without the tickers that repeat a date.
SELECT * FROM series_summary AS summary
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT ticker FROM prices GROUP BY ticker, trade_date HAVING count(*) > 1) AS repeated
    WHERE repeated.ticker IS NOT DISTINCT FROM summary.ticker
)
