-- Daily flows of each market's feed far off the median of the 56 calendar days before.
WITH daily AS (
    UNPIVOT (SELECT market, feed, CAST(activity_date AS DATE) AS day, sum(new_subscriptions) AS new_subscriptions,
                    sum(self_install) AS self_install,
                    sum(professional_install) AS professional_install,
                    sum(total_disconnects) AS total_disconnects,
                    sum(post_install_returns) AS post_install_returns,
                    sum(disconnects) AS disconnects
             FROM activity WHERE market IS NOT NULL AND activity_date IS NOT NULL GROUP BY ALL)
    ON new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects INTO NAME metric VALUE value
),
levels AS (
    SELECT a.market, a.feed, a.day, a.metric, a.value, median(b.value) AS usual, list(b.value) AS earlier
    FROM daily a JOIN daily b
      ON a.market = b.market AND a.feed = b.feed AND a.metric = b.metric AND b.day BETWEEN a.day - 56 AND a.day - 1
    GROUP BY ALL HAVING count(*) >= 28
),
spreads AS (
    SELECT * EXCLUDE (earlier), list_aggregate(list_transform(earlier, lambda v: abs(v - usual)), 'median') AS spread FROM levels
)
SELECT market, feed, day, metric, CAST(value AS BIGINT) AS value, usual, spread
FROM spreads WHERE abs(value - usual) > 6 * greatest(spread, 1)
