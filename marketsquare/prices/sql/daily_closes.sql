SELECT ticker, trade_date, close_price
FROM daily_prices
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, close_price DESC) = 1
