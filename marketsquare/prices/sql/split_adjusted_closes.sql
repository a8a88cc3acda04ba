-- uses: daily_closes
WITH steps AS (
    SELECT *, ln(lag(close_price) OVER series / close_price) AS step,
           ln(lag(close_price, 2) OVER series / lead(close_price) OVER series) AS wider_step
    FROM daily_closes
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
), tolerances AS (
    SELECT ticker, least(greatest(4 * sqrt(avg(step * step) FILTER (abs(step) < 0.3)), 0.02), 0.1) AS tolerance
    FROM steps GROUP BY ticker
), splits AS (
    SELECT steps.*, split_ratio
    FROM steps JOIN tolerances USING (ticker)
    LEFT JOIN (SELECT unnest([1 / 20, 1 / 10, 1 / 5, 1 / 4, 1 / 3, 1 / 2, 3 / 2, 2, 3, 4, 5, 10, 20]) AS split_ratio)
        ON abs(step - ln(split_ratio)) <= tolerance AND abs(wider_step - ln(split_ratio)) <= 2 * tolerance
)
SELECT ticker, trade_date, close_price, split_ratio,
       close_price / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close,
       split_ratio IS NULL AND coalesce(abs(step) >= 0.3, false)
           AND coalesce(abs(wider_step) >= abs(step) / 2, true) AS doubtful
FROM splits
WINDOW later AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
