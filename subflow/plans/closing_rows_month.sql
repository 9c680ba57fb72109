-- Rows on the closing day of their month.
SELECT activity_date, market, total_subscribers, feed, loaded_at, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects,
       CAST(year(activity_date) AS INT) AS year, CAST(month(activity_date) AS INT) AS period
FROM activity WHERE activity_date IS NOT NULL AND CAST(activity_date AS DATE) = last_day(activity_date)
