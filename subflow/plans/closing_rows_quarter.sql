-- Rows on the closing day of their quarter.
SELECT activity_date, market, total_subscribers, feed, loaded_at, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects,
       CAST(year(activity_date) AS INT) AS year, CAST(quarter(activity_date) AS INT) AS period
FROM activity WHERE activity_date IS NOT NULL AND strftime(CAST(activity_date AS DATE), '%m-%d') IN ('03-31', '06-30', '09-30', '12-31')
