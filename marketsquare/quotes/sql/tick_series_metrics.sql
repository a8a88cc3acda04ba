-- uses: finite_quotes
WITH changes AS (
    SELECT tick_id, symbol, quote_time, price,
           price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY quote_time, tick_id), 0) - 1 AS pct_change
    FROM finite_quotes
)
SELECT *,
       CASE WHEN count(*) OVER ten = 10 THEN avg(price) OVER ten END AS ma_10,
       CASE WHEN count(*) OVER thirty = 30 THEN avg(price) OVER thirty END AS ma_30,
       CASE WHEN count(pct_change) OVER ten = 10 THEN stddev_samp(pct_change) OVER ten * sqrt(252) END AS vol_10
FROM changes
WINDOW ten AS (PARTITION BY symbol ORDER BY quote_time, tick_id ROWS 9 PRECEDING),
       thirty AS (PARTITION BY symbol ORDER BY quote_time, tick_id ROWS 29 PRECEDING)
