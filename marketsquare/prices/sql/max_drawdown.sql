-- uses: daily_closes
WITH highs AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS high FROM daily_closes
), worst AS (
    SELECT ticker, high, close_price / high - 1 AS depth, CASE WHEN close_price < high THEN trade_date END AS trough
    FROM highs
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth, trade_date) = 1
)
SELECT ticker, depth AS max_drawdown,
       max(trade_date) FILTER (trade_date < trough AND close_price = high) AS peak_date,
       trough AS trough_date,
       min(trade_date) FILTER (trade_date > trough AND close_price >= high) AS recovery_date
FROM worst JOIN daily_closes USING (ticker) GROUP BY ticker, depth, trough
