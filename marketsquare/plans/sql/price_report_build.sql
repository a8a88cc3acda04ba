-- uses: price_folder_load as prices, reported_summary
SELECT * FROM reported_summary
