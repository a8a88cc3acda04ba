-- uses: daily_closes
WITH bars AS (
    SELECT ticker, bar_interval, date_trunc(unit, trade_date)::DATE AS bar_date,
           arg_max(close_price, trade_date) AS close_price
    FROM (SELECT *, unnest(['1wk', '1mo']) AS bar_interval, unnest(['week', 'month']) AS unit FROM daily_closes)
    GROUP BY ALL
), changes AS (
    SELECT *, close_price / lag(close_price) OVER series - 1 AS pct_change, row_number() OVER series AS row_no
    FROM bars
    WINDOW series AS (PARTITION BY ticker, bar_interval ORDER BY bar_date)
)
SELECT * EXCLUDE (row_no),
       CASE WHEN row_no >= 10 THEN avg(close_price) OVER (series ROWS 9 PRECEDING) END AS ma_10,
       CASE WHEN row_no >= 30 THEN avg(close_price) OVER (series ROWS 29 PRECEDING) END AS ma_30,
       CASE WHEN row_no >= 11 THEN stddev_samp(pct_change) OVER (series ROWS 9 PRECEDING) * sqrt(252) END AS vol_10
FROM changes
WINDOW series AS (PARTITION BY ticker, bar_interval ORDER BY bar_date)
