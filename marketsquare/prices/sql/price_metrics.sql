-- uses: valid_prices as prices, series_metrics
SELECT * FROM series_metrics
