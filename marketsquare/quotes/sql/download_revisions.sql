-- uses: download_bars
WITH closes AS (
    SELECT * FROM download_bars
    WHERE trade_date IS NOT NULL AND close_price IS NOT NULL
      AND run_id IN (SELECT run_id FROM fetch_runs WHERE bar_interval IS NULL OR bar_interval = '1d')
    QUALIFY bar_no = max(bar_no) OVER (PARTITION BY download_id, trade_date)
)
SELECT ticker, trade_date, download_id, lag(download_id) OVER snapshots AS previous_download_id,
       lag(close_price) OVER snapshots AS old_close, close_price AS new_close
FROM closes
WINDOW snapshots AS (PARTITION BY ticker, trade_date ORDER BY fetched_at, download_id)
QUALIFY old_close <> new_close
