-- The first five rows in date, market and column order.
SELECT CAST(row_number() OVER (ORDER BY activity_date ASC NULLS LAST, market ASC NULLS LAST, new_subscriptions ASC NULLS LAST, self_install ASC NULLS LAST, professional_install ASC NULLS LAST, total_disconnects ASC NULLS LAST, post_install_returns ASC NULLS LAST, disconnects ASC NULLS LAST, total_subscribers ASC NULLS LAST, feed ASC NULLS LAST, loaded_at ASC NULLS LAST) AS INT) AS position, activity_date, market, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects, total_subscribers, feed, loaded_at
FROM activity
ORDER BY activity_date ASC NULLS LAST, market ASC NULLS LAST, new_subscriptions ASC NULLS LAST, self_install ASC NULLS LAST, professional_install ASC NULLS LAST, total_disconnects ASC NULLS LAST, post_install_returns ASC NULLS LAST, disconnects ASC NULLS LAST, total_subscribers ASC NULLS LAST, feed ASC NULLS LAST, loaded_at ASC NULLS LAST
LIMIT 5
