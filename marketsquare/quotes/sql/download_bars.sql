-- uses: judged_downloads
WITH usable AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, download_id DESC) = 1 AS is_newest
    FROM judged_downloads WHERE problem IS NULL
)
SELECT download_id, run_id, ticker, fetched_at, is_newest, bar_no,
       CASE WHEN list_contains(column_names, 'Date') THEN bar.bar_date ELSE bar.bar_time::DATE END AS trade_date,
       CASE WHEN list_contains(column_names, 'Close') THEN bar.close_price ELSE bar.adj_close END AS listed_close,
       CASE WHEN isfinite(listed_close) THEN listed_close END AS close_price
FROM (SELECT * EXCLUDE (bars), unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_no FROM usable)
