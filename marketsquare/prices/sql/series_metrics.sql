-- The report's metrics of whichever table a definition supplies as prices.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close_price) - 1 AS series_pos
    FROM prices
), changes AS (
    SELECT *, close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY series_pos), 0) - 1 AS pct_change
    FROM numbered
)
SELECT ticker, series_pos, trade_date, close_price, pct_change,
       CASE WHEN series_pos >= 9 THEN avg(close_price) OVER ten END AS ma_10,
       CASE WHEN series_pos >= 29 THEN avg(close_price) OVER thirty END AS ma_30,
       CASE WHEN count(pct_change) OVER ten = 10 THEN stddev_samp(pct_change) OVER ten * sqrt(252) END AS vol_10
FROM changes
WINDOW ten AS (PARTITION BY ticker ORDER BY series_pos ROWS 9 PRECEDING),
       thirty AS (PARTITION BY ticker ORDER BY series_pos ROWS 29 PRECEDING)
