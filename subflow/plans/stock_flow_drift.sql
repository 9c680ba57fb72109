-- Days where a feed's stock does not move by its own connects minus disconnects.
WITH series_days AS (
    SELECT market, feed, CAST(activity_date AS DATE) AS day,
           CAST(sum(total_subscribers) AS BIGINT) AS stock,
           CAST(sum(new_subscriptions) AS BIGINT) AS new,
           CAST(sum(total_disconnects) AS BIGINT) AS lost
    FROM activity WHERE market IS NOT NULL AND activity_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.market, t.feed, t.day, t.stock - y.stock - (t.new - t.lost) AS drift
FROM series_days t JOIN series_days y
  ON t.market = y.market AND t.feed = y.feed AND y.day = CAST(t.day - INTERVAL 1 DAY AS DATE)
WHERE t.stock - y.stock - (t.new - t.lost) <> 0
