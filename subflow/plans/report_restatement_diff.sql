-- Report rows that the updates add, remove or change.
WITH u AS (
    SELECT *, CAST(activity_date AS DATE) AS day FROM activity_updates
    WHERE market IS NOT NULL AND activity_date IS NOT NULL AND change IN ('upsert', 'delete')
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY market, day, feed
        ORDER BY loaded_at DESC NULLS LAST, activity_date DESC NULLS LAST, market DESC NULLS LAST,
                 new_subscriptions DESC NULLS LAST, self_install DESC NULLS LAST,
                 professional_install DESC NULLS LAST, total_disconnects DESC NULLS LAST,
                 post_install_returns DESC NULLS LAST, disconnects DESC NULLS LAST,
                 total_subscribers DESC NULLS LAST, feed DESC NULLS LAST, change DESC NULLS LAST) AS rn
    FROM u
),
winners AS (SELECT * FROM ranked WHERE rn = 1),
merged AS (
    SELECT a.* FROM activity a
    WHERE NOT EXISTS (
        SELECT 1 FROM winners w
        WHERE w.market = a.market AND w.day = CAST(a.activity_date AS DATE) AND w.feed = a.feed)
    UNION ALL
    SELECT activity_date, market, new_subscriptions, self_install, professional_install, total_disconnects,
           post_install_returns, disconnects, total_subscribers, feed, loaded_at
    FROM winners WHERE change = 'upsert'
),
b_days AS (
    SELECT CAST(activity_date AS DATE) AS d, market,
           new_subscriptions, self_install, professional_install,
           total_disconnects, post_install_returns, disconnects, total_subscribers
    FROM activity
    WHERE activity_date IS NOT NULL
),
b_graded AS (
    SELECT 'week' AS grain, CAST(year(d) AS INT) AS year, CAST(strftime(d, '%U') AS INT) AS period,
           dayofweek(d) = 0 AS is_close, * FROM b_days
    UNION ALL
    SELECT 'month', CAST(year(d) AS INT), CAST(month(d) AS INT), d = last_day(d), * FROM b_days
    UNION ALL
    SELECT 'quarter', CAST(year(d) AS INT), CAST(quarter(d) AS INT),
           (month(d) = 3 AND day(d) = 31) OR (month(d) = 6 AND day(d) = 30)
           OR (month(d) = 9 AND day(d) = 30) OR (month(d) = 12 AND day(d) = 31), * FROM b_days
),
b_sectioned AS (
    SELECT grain, FALSE AS is_total, market AS section_market, * EXCLUDE (grain) FROM b_graded WHERE market IS NOT NULL
    UNION ALL
    SELECT grain, TRUE, NULL, * EXCLUDE (grain) FROM b_graded
),
b_flows AS (
    SELECT grain, is_total, section_market AS market, year, period,
           CAST(sum(new_subscriptions) AS BIGINT) AS new_subscriptions,
           CAST(sum(self_install) AS BIGINT) AS self_install,
           CAST(sum(professional_install) AS BIGINT) AS professional_install,
           CAST(sum(total_disconnects) AS BIGINT) AS total_disconnects,
           CAST(sum(post_install_returns) AS BIGINT) AS post_install_returns,
           CAST(sum(disconnects) AS BIGINT) AS disconnects
    FROM b_sectioned GROUP BY ALL
),
b_stock AS (
    SELECT grain, is_total, section_market AS market, year, period,
           CAST(sum(total_subscribers) AS BIGINT) AS total_subscribers
    FROM b_sectioned WHERE is_close GROUP BY ALL
),
b_joined AS (
    SELECT f.*, s.total_subscribers
    FROM b_flows f JOIN b_stock s
      ON f.grain = s.grain AND f.is_total = s.is_total AND f.market IS NOT DISTINCT FROM s.market
     AND f.year = s.year AND f.period = s.period
),
b_report AS (
    SELECT grain, is_total, market, year, period,
           lag(total_subscribers) OVER (PARTITION BY grain, is_total, market ORDER BY year, period) AS beginning_subs,
           new_subscriptions, self_install, professional_install, total_disconnects,
           post_install_returns, disconnects,
           new_subscriptions - total_disconnects AS net_gain,
           total_subscribers
    FROM b_joined
),
days AS (
    SELECT CAST(activity_date AS DATE) AS d, market,
           new_subscriptions, self_install, professional_install,
           total_disconnects, post_install_returns, disconnects, total_subscribers
    FROM merged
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
SELECT coalesce(b.grain, a.grain) AS grain, coalesce(b.is_total, a.is_total) AS is_total,
       coalesce(b.market, a.market) AS market, coalesce(b.year, a.year) AS year, coalesce(b.period, a.period) AS period,
       CASE WHEN b.grain IS NULL THEN 'added' WHEN a.grain IS NULL THEN 'removed' ELSE 'changed' END AS status,
       b.net_gain AS before_net_gain, a.net_gain AS after_net_gain,
       b.total_subscribers AS before_total_subscribers, a.total_subscribers AS after_total_subscribers
FROM b_report b FULL OUTER JOIN report a
  ON b.grain = a.grain AND b.is_total = a.is_total AND b.market IS NOT DISTINCT FROM a.market
 AND b.year = a.year AND b.period = a.period
WHERE b.grain IS NULL OR a.grain IS NULL
   OR b.beginning_subs IS DISTINCT FROM a.beginning_subs
   OR b.new_subscriptions IS DISTINCT FROM a.new_subscriptions
   OR b.self_install IS DISTINCT FROM a.self_install
   OR b.professional_install IS DISTINCT FROM a.professional_install
   OR b.total_disconnects IS DISTINCT FROM a.total_disconnects
   OR b.post_install_returns IS DISTINCT FROM a.post_install_returns
   OR b.disconnects IS DISTINCT FROM a.disconnects
   OR b.net_gain IS DISTINCT FROM a.net_gain
   OR b.total_subscribers IS DISTINCT FROM a.total_subscribers
