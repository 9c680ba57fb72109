-- Monthly flows per section over rows loaded before the fourth day of the next month, with the count of later rows.
WITH rows AS (
    SELECT CAST(year(activity_date) AS INT) AS year, CAST(month(activity_date) AS INT) AS month, market,
           loaded_at < CAST(date_trunc('month', activity_date) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP) AS counted,
           new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects
    FROM activity WHERE activity_date IS NOT NULL
),
sectioned AS (
    SELECT FALSE AS is_total, market AS section_market, * FROM rows WHERE market IS NOT NULL
    UNION ALL
    SELECT TRUE, NULL, * FROM rows
)
SELECT is_total, section_market AS market, year, month,
       CAST(sum(new_subscriptions) FILTER (WHERE counted) AS BIGINT) AS new_subscriptions,
       CAST(sum(self_install) FILTER (WHERE counted) AS BIGINT) AS self_install,
       CAST(sum(professional_install) FILTER (WHERE counted) AS BIGINT) AS professional_install,
       CAST(sum(total_disconnects) FILTER (WHERE counted) AS BIGINT) AS total_disconnects,
       CAST(sum(post_install_returns) FILTER (WHERE counted) AS BIGINT) AS post_install_returns,
       CAST(sum(disconnects) FILTER (WHERE counted) AS BIGINT) AS disconnects,
       CAST(count(*) FILTER (WHERE NOT counted) AS BIGINT) AS dropped_rows
FROM sectioned GROUP BY is_total, section_market, year, month
