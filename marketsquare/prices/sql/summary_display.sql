-- uses: ticker_summary
WITH shown AS (
    SELECT ticker, [round(figure::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE
                    FOR figure IN [total_return * 100, return_5d * 100, vol_10 * 100, last_close]] AS figures
    FROM ticker_summary
)
SELECT ticker, format('{:.2f}%', figures[1]) AS total_return, format('{:.2f}%', figures[2]) AS return_5d,
       format('{:.2f}%', figures[3]) AS vol_10, format('{:,.2f}', figures[4]) AS last_close
FROM shown
