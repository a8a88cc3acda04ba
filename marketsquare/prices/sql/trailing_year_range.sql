-- uses: daily_closes
SELECT *, max(close_price) OVER whole AS high_52w, min(close_price) OVER whole AS low_52w,
       coalesce(close_price > max(close_price) OVER earlier, false) AS new_high,
       coalesce(close_price < min(close_price) OVER earlier, false) AS new_low
FROM daily_closes
WINDOW whole AS (PARTITION BY ticker ORDER BY trade_date RANGE INTERVAL 363 DAYS PRECEDING),
       earlier AS (PARTITION BY ticker ORDER BY trade_date
                   RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
