-- Every valid request answered with the section it asks for.
WITH r AS (SELECT DISTINCT * FROM report_requests),
valid AS (
    SELECT request_id, grain, market,
           CASE WHEN year_filter IS NULL OR year_filter = '' THEN NULL ELSE CAST(year_filter AS INT) END AS req_year,
           market IS NOT NULL AND flow_scope = 'all_markets' AS all_flows
    FROM r
    WHERE grain IN ('week', 'month', 'quarter')
      AND (year_filter IS NULL OR year_filter = '' OR regexp_full_match(year_filter, '[0-9]{4}'))
      AND (flow_scope IS NULL OR flow_scope IN ('market', 'all_markets'))
),
days AS (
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
),
picked AS (
    SELECT v.request_id, v.all_flows, j.grain, j.is_total, j.market, j.year, j.period,
           j.new_subscriptions, j.self_install, j.professional_install, j.total_disconnects,
           j.post_install_returns, j.disconnects, j.total_subscribers
    FROM valid v JOIN joined j
      ON j.grain = v.grain AND j.is_total = (v.market IS NULL) AND j.market IS NOT DISTINCT FROM v.market
     AND (v.req_year IS NULL OR j.year = v.req_year)
),
answered AS (
    SELECT p.request_id, p.year, p.period,
           lag(p.total_subscribers) OVER (PARTITION BY p.request_id ORDER BY p.year, p.period) AS beginning_subs,
           CASE WHEN p.all_flows THEN t.new_subscriptions ELSE p.new_subscriptions END AS new_subscriptions,
           CASE WHEN p.all_flows THEN t.self_install ELSE p.self_install END AS self_install,
           CASE WHEN p.all_flows THEN t.professional_install ELSE p.professional_install END AS professional_install,
           CASE WHEN p.all_flows THEN t.total_disconnects ELSE p.total_disconnects END AS total_disconnects,
           CASE WHEN p.all_flows THEN t.post_install_returns ELSE p.post_install_returns END AS post_install_returns,
           CASE WHEN p.all_flows THEN t.disconnects ELSE p.disconnects END AS disconnects,
           p.total_subscribers
    FROM picked p LEFT JOIN flows t ON t.is_total AND t.grain = p.grain AND t.year = p.year AND t.period = p.period
)
SELECT request_id, year, period, beginning_subs, new_subscriptions, self_install, professional_install,
       total_disconnects, post_install_returns, disconnects,
       new_subscriptions - total_disconnects AS net_gain, total_subscribers
FROM answered
