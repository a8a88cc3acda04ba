-- uses: ticker_summary
WITH anchored AS (
    SELECT ticker, total_return, min(total_return) OVER () AS low, median(total_return) OVER () AS middle,
           max(total_return) OVER () AS high
    FROM ticker_summary
), placed AS (
    SELECT ticker, total_return,
           CASE WHEN total_return = middle THEN 0.5
                WHEN total_return < middle THEN 0.5 * (total_return - low) / (middle - low)
                ELSE 0.5 + 0.5 * (total_return - middle) / (high - middle)
           END AS scale_pos
    FROM anchored
)
SELECT *,
       CASE WHEN scale_pos IS NOT NULL THEN array_to_string([
           printf('%02X', floor(0.5 + CASE WHEN scale_pos <= 0.5 THEN stops[1] + (stops[2] - stops[1]) * 2 * scale_pos
                                           ELSE stops[2] + (stops[3] - stops[2]) * (2 * scale_pos - 1) END)::INT)
           FOR stops IN [[248, 255, 99], [105, 235, 190], [107, 132, 123]]
       ], '') END AS color
FROM placed
