-- uses: valid_prices
SELECT * FROM valid_prices ORDER BY ticker NULLS LAST, trade_date, close_price LIMIT 5
