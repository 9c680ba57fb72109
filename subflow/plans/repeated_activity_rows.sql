-- Rows stored more than once, identical in every column.
SELECT activity_date, market, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects, total_subscribers, feed, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM activity GROUP BY ALL HAVING count(*) >= 2
