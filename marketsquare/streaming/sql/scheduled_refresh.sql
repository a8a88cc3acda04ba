-- uses: newest_download_prices as prices, reported_summary
SELECT * FROM (SELECT DISTINCT ticker, download_id FROM prices) JOIN reported_summary USING (ticker)
