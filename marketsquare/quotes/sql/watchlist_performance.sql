-- uses: watchlist_return_ranking
WITH benchmark AS (
    SELECT run_id, arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS benchmark_return
    FROM (SELECT DISTINCT run_id, day_before, started_at FROM run_requests)
    JOIN daily_closes ON ticker = 'ZQIDX' AND trade_date > day_before AND trade_date <= started_at::DATE
    GROUP BY run_id HAVING count(*) >= 2
), baskets AS (
    SELECT run_id, count(*) AS n_symbols, count(*) FILTER (total_return > 0) AS n_gained,
           avg(total_return) AS basket_return
    FROM watchlist_return_ranking GROUP BY run_id
)
SELECT *, basket_return - benchmark_return AS excess_return FROM baskets LEFT JOIN benchmark USING (run_id)
