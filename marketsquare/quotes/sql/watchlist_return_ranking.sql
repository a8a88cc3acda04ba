-- uses: run_closes
WITH totals AS (
    SELECT run_id, symbol, count(*) AS n_rows,
           arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS total_return
    FROM run_closes GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY total_return DESC, symbol) AS place
FROM totals WHERE n_rows >= 2
