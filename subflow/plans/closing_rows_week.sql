-- Rows on the closing day of their week.
SELECT activity_date, market, total_subscribers, feed, loaded_at, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects,
       CAST(year(activity_date) AS INT) AS year, CAST(strftime(CAST(activity_date AS DATE), '%U') AS INT) AS period
FROM activity WHERE activity_date IS NOT NULL AND dayofweek(activity_date) = 0
