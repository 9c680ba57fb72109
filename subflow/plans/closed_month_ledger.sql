-- Every month's activity as known three days after its end: its own days are booked, and what has become
-- known about earlier days since the month before is an adjustment. For small tables only.
WITH updates AS (
    SELECT *, CAST(activity_date AS DATE) AS day FROM activity_updates
    WHERE market IS NOT NULL AND activity_date IS NOT NULL AND change IN ('upsert', 'delete')
),
cutoffs AS (
    SELECT CAST(m AS DATE) AS cutoff, m + INTERVAL 1 MONTH + INTERVAL 3 DAY AS closes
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
values_known AS (
    UNPIVOT (SELECT cutoff, is_total, market, date_trunc('month', d) AS own, sum(coalesce(new_subscriptions, 0)) AS new_subscriptions,
           sum(coalesce(self_install, 0)) AS self_install,
           sum(coalesce(professional_install, 0)) AS professional_install,
           sum(coalesce(total_disconnects, 0)) AS total_disconnects,
           sum(coalesce(post_install_returns, 0)) AS post_install_returns,
           sum(coalesce(disconnects, 0)) AS disconnects
             FROM sectioned GROUP BY ALL)
    ON new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects INTO NAME metric VALUE total
),
entries AS (
    SELECT cutoff, is_total, market, metric, CASE WHEN own = cutoff THEN total ELSE 0 END AS booked, CASE WHEN own < cutoff THEN total ELSE 0 END AS adjustment
    FROM values_known
    UNION ALL
    SELECT CAST(cutoff + INTERVAL 1 MONTH AS DATE), is_total, market, metric, 0, CASE WHEN own <= cutoff THEN -total ELSE 0 END
    FROM values_known WHERE cutoff < (SELECT max(cutoff) FROM cutoffs)
)
SELECT is_total, market, CAST(year(cutoff) AS INT) AS year, CAST(month(cutoff) AS INT) AS month, metric,
       CAST(sum(booked) AS BIGINT) AS booked, CAST(sum(adjustment) AS BIGINT) AS adjustment
FROM entries GROUP BY ALL HAVING sum(booked) <> 0 OR sum(adjustment) <> 0
