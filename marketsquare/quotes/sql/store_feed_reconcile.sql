-- uses: daily_closes, feed_closes
SELECT ticker, count(*) FILTER (gap <= 0.0001) AS n_agree, count(*) FILTER (gap > 0.0001) AS n_differ,
       count(close_price) - count(gap) AS n_store_only, count(feed_close) - count(gap) AS n_feed_only,
       max(gap) FILTER (gap > 0.0001) AS max_gap
FROM (SELECT *, abs(close_price - feed_close) AS gap FROM daily_closes FULL JOIN feed_closes USING (ticker, trade_date))
GROUP BY ticker
