-- uses: judged_downloads
WITH followed AS (
    SELECT download_id, lead(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at, download_id) AS valid_to,
           fetched_at AS valid_from
    FROM judged_downloads WHERE problem IS NULL
)
SELECT download_id, ticker, len(bars) AS n_bars,
       coalesce(problem, if(valid_to IS NULL, 'current', 'replaced')) AS outcome, valid_from, valid_to
FROM judged_downloads LEFT JOIN followed USING (download_id)
