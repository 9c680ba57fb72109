-- Harborview Metro's flows per week of 2017.
SELECT strftime(CAST(activity_date AS DATE), '%U') AS week,
       CAST(sum(new_subscriptions) AS BIGINT) AS new_subscriptions,
           CAST(sum(self_install) AS BIGINT) AS self_install,
           CAST(sum(professional_install) AS BIGINT) AS professional_install,
           CAST(sum(total_disconnects) AS BIGINT) AS total_disconnects,
           CAST(sum(post_install_returns) AS BIGINT) AS post_install_returns,
           CAST(sum(disconnects) AS BIGINT) AS disconnects
FROM activity WHERE market = 'Harborview Metro' AND year(activity_date) = 2017 GROUP BY ALL
