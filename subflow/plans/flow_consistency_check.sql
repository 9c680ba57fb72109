-- Rows whose connect or disconnect totals disagree with their parts.
SELECT activity_date, market, feed, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects,
       new_subscriptions - (self_install + professional_install) AS connect_gap,
       total_disconnects - (post_install_returns + disconnects) AS disconnect_gap
FROM activity
WHERE new_subscriptions - (self_install + professional_install) <> 0
   OR total_disconnects - (post_install_returns + disconnects) <> 0
