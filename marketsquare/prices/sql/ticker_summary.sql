-- uses: valid_prices as prices, series_summary
SELECT * FROM series_summary
