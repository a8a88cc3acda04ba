-- uses: valid_prices, scan_quotes
SELECT *, true AS refreshed FROM scan_quotes
UNION ALL
SELECT *, false FROM valid_prices ANTI JOIN scan_quotes USING (ticker)
