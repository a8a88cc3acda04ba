SELECT trade_date, ticker, close_price FROM daily_prices WHERE trade_date IS NOT NULL AND isfinite(close_price)
