WITH entries AS (
    SELECT run_id, upper(trim(unnest(typed), E' \t\r\n')) AS symbol, generate_subscripts(typed, 1) AS entry_no
    FROM (SELECT run_id, string_split(tickers, ',') AS typed FROM fetch_runs)
)
SELECT run_id, symbol, row_number() OVER (PARTITION BY run_id ORDER BY min(entry_no)) AS list_pos, count(*) AS mentions
FROM entries WHERE symbol <> '' GROUP BY run_id, symbol
