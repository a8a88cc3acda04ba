-- uses: run_requests, daily_closes
SELECT run_id, symbol, trade_date, close_price
FROM run_requests JOIN daily_closes ON ticker = symbol AND trade_date > day_before AND trade_date <= started_at::DATE
