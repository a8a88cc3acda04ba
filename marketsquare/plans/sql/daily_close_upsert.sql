-- uses: daily_closes, feed_closes
SELECT ticker, trade_date, coalesce(feed_close, stored.close_price) AS close_price,
       CASE WHEN stored.close_price IS NULL THEN 'inserted'
            WHEN feed_close <> stored.close_price THEN 'updated'
            ELSE 'unchanged'
       END AS outcome,
       CASE WHEN outcome = 'updated' THEN stored.close_price END AS old_close
FROM daily_closes AS stored FULL JOIN feed_closes USING (ticker, trade_date)
