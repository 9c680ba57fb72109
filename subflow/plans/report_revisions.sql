-- The monthly report as known at the start of every month, compared with that known a month earlier.
-- Written out as one report per month, for small tables only.
WITH updates AS (
    SELECT *, CAST(activity_date AS DATE) AS day FROM activity_updates
    WHERE market IS NOT NULL AND activity_date IS NOT NULL AND change IN ('upsert', 'delete')
),
cutoffs AS (
    SELECT CAST(m AS DATE) AS cutoff, m AS closes
    FROM (SELECT unnest(generate_series(date_trunc('month', min(least(loaded_at, activity_date))), date_trunc('month', max(greatest(loaded_at, activity_date))) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m
          FROM (SELECT loaded_at, activity_date FROM activity UNION ALL SELECT loaded_at, activity_date FROM activity_updates))
),
ranked AS (
    SELECT c.cutoff, u.*, row_number() OVER (
        PARTITION BY c.cutoff, u.market, u.day, u.feed
        ORDER BY loaded_at DESC, activity_date DESC,
                 new_subscriptions DESC NULLS LAST, self_install DESC NULLS LAST, professional_install DESC NULLS LAST,
                 total_disconnects DESC NULLS LAST, post_install_returns DESC NULLS LAST, disconnects DESC NULLS LAST,
                 total_subscribers DESC NULLS LAST, change DESC) AS rn
    FROM updates u JOIN cutoffs c ON u.loaded_at < c.closes
),
winners AS (SELECT * FROM ranked WHERE rn = 1),
known AS (
    SELECT c.cutoff, CAST(a.activity_date AS DATE) AS d, a.market, a.new_subscriptions, a.self_install, a.professional_install,
           a.total_disconnects, a.post_install_returns, a.disconnects, a.total_subscribers
    FROM activity a JOIN cutoffs c ON a.loaded_at < c.closes
    ANTI JOIN winners w ON w.cutoff = c.cutoff AND w.market = a.market AND w.day = CAST(a.activity_date AS DATE) AND w.feed = a.feed
    UNION ALL
    SELECT cutoff, day, market, new_subscriptions, self_install, professional_install,
           total_disconnects, post_install_returns, disconnects, total_subscribers
    FROM winners WHERE change = 'upsert'
),
sectioned AS (
    SELECT FALSE AS is_total, * FROM known WHERE market IS NOT NULL AND d IS NOT NULL
    UNION ALL
    SELECT TRUE, * REPLACE (NULL AS market) FROM known WHERE d IS NOT NULL
),
report AS (
    SELECT cutoff, is_total, market, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS period,
           CAST(sum(new_subscriptions) AS BIGINT) AS new_subscriptions, CAST(sum(total_disconnects) AS BIGINT) AS total_disconnects,
           CAST(sum(total_subscribers) FILTER (d = last_day(d)) AS BIGINT) AS total_subscribers
    FROM sectioned GROUP BY ALL HAVING count(*) FILTER (d = last_day(d)) > 0
),
before AS (SELECT * REPLACE (CAST(cutoff + INTERVAL 1 MONTH AS DATE) AS cutoff) FROM report WHERE cutoff < (SELECT max(cutoff) FROM cutoffs))
SELECT coalesce(a.cutoff, b.cutoff) AS cutoff, coalesce(a.is_total, b.is_total) AS is_total, coalesce(a.market, b.market) AS market,
       coalesce(a.year, b.year) AS year, coalesce(a.period, b.period) AS period,
       CASE WHEN b.cutoff IS NULL THEN 'added' WHEN a.cutoff IS NULL THEN 'removed' ELSE 'changed' END AS status,
       a.new_subscriptions, a.total_disconnects, a.total_subscribers
FROM report a FULL OUTER JOIN before b
  ON a.cutoff = b.cutoff AND a.is_total = b.is_total AND a.market IS NOT DISTINCT FROM b.market AND a.year = b.year AND a.period = b.period
WHERE a.cutoff IS NULL OR b.cutoff IS NULL OR a.new_subscriptions IS DISTINCT FROM b.new_subscriptions
   OR a.total_disconnects IS DISTINCT FROM b.total_disconnects OR a.total_subscribers IS DISTINCT FROM b.total_subscribers
