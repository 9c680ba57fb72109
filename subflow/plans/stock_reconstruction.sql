-- Daily stock per market feed, missing values rolled forward by the day's flows.
WITH series_days AS (
    SELECT market, feed, CAST(activity_date AS DATE) AS day,
           CAST(sum(total_subscribers) AS BIGINT) AS stock,
           CAST(sum(new_subscriptions) AS BIGINT) AS new,
           CAST(sum(total_disconnects) AS BIGINT) AS lost
    FROM activity WHERE market IS NOT NULL AND activity_date IS NOT NULL
    GROUP BY ALL
),
bounds AS (SELECT market, feed, min(day) AS first_day, max(day) AS last_day FROM series_days GROUP BY ALL),
calendar AS (
    SELECT b.market, b.feed, CAST(g.day AS DATE) AS day
    FROM bounds b, LATERAL generate_series(b.first_day, b.last_day, INTERVAL 1 DAY) AS g(day)
),
filled AS (
    SELECT c.market, c.feed, c.day, s.stock AS known,
           coalesce(s.new, 0) - coalesce(s.lost, 0) AS flow
    FROM calendar c LEFT JOIN series_days s ON c.market = s.market AND c.feed = s.feed AND c.day = s.day
),
grouped AS (
    SELECT *, count(known) OVER (PARTITION BY market, feed ORDER BY day) AS anchor FROM filled
),
anchored AS (
    SELECT *, first_value(known) OVER (PARTITION BY market, feed, anchor ORDER BY day) AS anchor_stock,
           sum(CASE WHEN known IS NULL THEN flow ELSE 0 END)
               OVER (PARTITION BY market, feed, anchor ORDER BY day) AS since
    FROM grouped
)
SELECT market, feed, day,
       CAST(CASE WHEN known IS NOT NULL THEN known
                 WHEN anchor = 0 THEN NULL
                 ELSE anchor_stock + since END AS BIGINT) AS stock,
       known IS NULL AS reconstructed
FROM anchored
