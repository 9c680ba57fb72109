-- Harborview Metro's rows of calendar year 2019.
SELECT activity_date, market, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects, total_subscribers, feed, loaded_at FROM activity WHERE market = 'Harborview Metro' AND year(activity_date) = 2019
