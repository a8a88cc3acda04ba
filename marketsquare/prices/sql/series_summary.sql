-- uses: series_metrics
WITH series AS (
    SELECT ticker, list(close_price ORDER BY series_pos) AS closes,
           list(vol_10 ORDER BY series_pos) FILTER (vol_10 IS NOT NULL) AS volatilities
    FROM series_metrics GROUP BY ticker
)
SELECT ticker,
       CASE WHEN len(closes) >= 2 THEN closes[-1] / nullif(closes[1], 0) - 1 END AS total_return,
       closes[-1] / nullif(closes[-6], 0) - 1 AS return_5d,
       volatilities[-1] AS vol_10,
       closes[-1] AS last_close
FROM series
