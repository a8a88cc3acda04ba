SELECT DISTINCT * FROM quote_ticks WHERE isfinite(price)
