-- The typed activity table the stream builds: every row once, the day as a date.
SELECT CAST(activity_date AS DATE) AS activity_date, market, new_subscriptions, self_install, professional_install,
       total_disconnects, post_install_returns, disconnects, total_subscribers, feed, loaded_at
FROM activity
