-- Activity with updates applied by market, day and feed; the latest update wins.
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
)
SELECT * FROM merged
