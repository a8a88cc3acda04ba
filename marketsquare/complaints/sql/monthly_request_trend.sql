-- uses: clean_rows
WITH monthly AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS n FROM clean_rows GROUP BY ALL
)
SELECT this.month_start, strftime(this.month_start, '%Y-%m') AS month_label, this.n,
       this.n / month_ago.n - 1 AS month_change, this.n / year_ago.n - 1 AS year_change
FROM monthly AS this
LEFT JOIN monthly AS month_ago ON month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago ON year_ago.month_start = this.month_start - INTERVAL 12 MONTHS
