SELECT symbol, count(*) FILTER (archived) AS n_archived, count(*) FILTER (NOT archived) AS n_quarantined,
       count(*) FILTER (archived AND published_at > quote_time + INTERVAL 10 MINUTES) AS n_late,
       max(quote_time) FILTER (archived) AS last_time,
       last(price ORDER BY quote_time, tick_id) FILTER (archived) AS last_price
FROM (SELECT DISTINCT *, coalesce(isfinite(price), false) AS archived FROM quote_ticks)
GROUP BY symbol
