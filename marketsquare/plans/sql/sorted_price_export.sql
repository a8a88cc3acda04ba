-- uses: valid_prices
SELECT row_number() OVER (ORDER BY ticker NULLS LAST, trade_date, close_price) AS row_no, *, row_no <= 5 AS in_preview
FROM valid_prices
