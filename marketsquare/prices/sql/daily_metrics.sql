-- uses: daily_closes
WITH changes AS (
    SELECT *, row_number() OVER series AS row_no, close_price / lag(close_price) OVER series - 1 AS pct_change
    FROM daily_closes
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT *,
       CASE WHEN row_no >= 10 THEN avg(close_price) OVER (series ROWS 9 PRECEDING) END AS ma_10,
       CASE WHEN row_no >= 30 THEN avg(close_price) OVER (series ROWS 29 PRECEDING) END AS ma_30,
       CASE WHEN row_no >= 11 THEN stddev_samp(pct_change) OVER (series ROWS 9 PRECEDING) * sqrt(252) END AS vol_10
FROM changes
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
