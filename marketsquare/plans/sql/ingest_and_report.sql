-- uses: refreshed_store as prices, reported_summary
SELECT ticker, coalesce(ticker IN (SELECT ticker FROM prices WHERE refreshed), false) AS refreshed, * EXCLUDE (ticker)
FROM reported_summary
