-- Each market's closing-day stock per grain and period.
WITH days AS (
    SELECT CAST(activity_date AS DATE) AS d, market,
           new_subscriptions, self_install, professional_install,
           total_disconnects, post_install_returns, disconnects, total_subscribers
    FROM activity
    WHERE activity_date IS NOT NULL
),
graded AS (
    SELECT 'week' AS grain, CAST(year(d) AS INT) AS year, CAST(strftime(d, '%U') AS INT) AS period,
           dayofweek(d) = 0 AS is_close, * FROM days
    UNION ALL
    SELECT 'month', CAST(year(d) AS INT), CAST(month(d) AS INT), d = last_day(d), * FROM days
    UNION ALL
    SELECT 'quarter', CAST(year(d) AS INT), CAST(quarter(d) AS INT),
           (month(d) = 3 AND day(d) = 31) OR (month(d) = 6 AND day(d) = 30)
           OR (month(d) = 9 AND day(d) = 30) OR (month(d) = 12 AND day(d) = 31), * FROM days
),
sectioned AS (
    SELECT grain, FALSE AS is_total, market AS section_market, * EXCLUDE (grain) FROM graded WHERE market IS NOT NULL
    UNION ALL
    SELECT grain, TRUE, NULL, * EXCLUDE (grain) FROM graded
),
flows AS (
    SELECT grain, is_total, section_market AS market, year, period,
           CAST(sum(new_subscriptions) AS BIGINT) AS new_subscriptions,
           CAST(sum(self_install) AS BIGINT) AS self_install,
           CAST(sum(professional_install) AS BIGINT) AS professional_install,
           CAST(sum(total_disconnects) AS BIGINT) AS total_disconnects,
           CAST(sum(post_install_returns) AS BIGINT) AS post_install_returns,
           CAST(sum(disconnects) AS BIGINT) AS disconnects
    FROM sectioned GROUP BY ALL
),
stock AS (
    SELECT grain, is_total, section_market AS market, year, period,
           CAST(sum(total_subscribers) AS BIGINT) AS total_subscribers
    FROM sectioned WHERE is_close GROUP BY ALL
),
joined AS (
    SELECT f.*, s.total_subscribers
    FROM flows f JOIN stock s
      ON f.grain = s.grain AND f.is_total = s.is_total AND f.market IS NOT DISTINCT FROM s.market
     AND f.year = s.year AND f.period = s.period
),
report AS (
    SELECT grain, is_total, market, year, period,
           lag(total_subscribers) OVER (PARTITION BY grain, is_total, market ORDER BY year, period) AS beginning_subs,
           new_subscriptions, self_install, professional_install, total_disconnects,
           post_install_returns, disconnects,
           new_subscriptions - total_disconnects AS net_gain,
           total_subscribers
    FROM joined
)
SELECT grain, section_market AS market, year, period,
       CAST(sum(total_subscribers) AS BIGINT) AS total_subscribers, CAST(count(*) AS BIGINT) AS rows
FROM sectioned WHERE is_close AND NOT is_total GROUP BY ALL
