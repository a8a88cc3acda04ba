-- uses: current_requests
WITH placed AS (
    SELECT borough, created_at::DATE AS opened_on, CASE WHEN duration IS NOT NULL THEN closed_at::DATE END AS closed_on
    FROM current_requests WHERE duration IS NOT NULL OR lower(status) <> 'closed'
), calendar AS (
    SELECT generate_series(min(opened_on), max(opened_on), INTERVAL 1 DAY) AS dates FROM placed
), grid AS (
    SELECT borough, unnest((SELECT dates FROM calendar))::DATE AS calendar_date
    FROM (SELECT DISTINCT borough FROM placed)
), opened AS (
    SELECT borough, opened_on AS calendar_date, count(*) AS n FROM placed GROUP BY ALL
), closed AS (
    SELECT borough, closed_on AS calendar_date, count(*) AS n FROM placed GROUP BY ALL
)
SELECT borough, calendar_date, coalesce(opened.n, 0) AS n_opened, coalesce(closed.n, 0) AS n_closed,
       sum(n_opened - n_closed) OVER (PARTITION BY borough ORDER BY calendar_date)::BIGINT AS backlog
FROM grid LEFT JOIN opened USING (borough, calendar_date) LEFT JOIN closed USING (borough, calendar_date)
