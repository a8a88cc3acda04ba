-- uses: daily_metrics
SELECT * EXCLUDE (row_no) FROM daily_metrics
