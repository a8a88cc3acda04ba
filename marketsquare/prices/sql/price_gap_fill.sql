-- uses: daily_closes
WITH grid AS (
    SELECT ticker, trade_date
    FROM (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM daily_closes GROUP BY ticker)
    JOIN (SELECT DISTINCT trade_date FROM daily_closes) ON trade_date BETWEEN first_date AND last_date
)
SELECT grid.ticker, grid.trade_date, close_price, known.trade_date AS source_date,
       known.trade_date <> grid.trade_date AS is_filled
FROM grid ASOF JOIN daily_closes AS known ON grid.ticker = known.ticker AND grid.trade_date >= known.trade_date
