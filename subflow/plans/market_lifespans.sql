-- First and last day, days present and days missing per market.
SELECT market, min(CAST(activity_date AS DATE)) AS first_day, max(CAST(activity_date AS DATE)) AS last_day,
       CAST(count(DISTINCT CAST(activity_date AS DATE)) AS BIGINT) AS days_present,
       CAST(datediff('day', min(CAST(activity_date AS DATE)), max(CAST(activity_date AS DATE))) + 1
            - count(DISTINCT CAST(activity_date AS DATE)) AS BIGINT) AS days_missing,
       CAST(count(*) AS BIGINT) AS rows
FROM activity WHERE market IS NOT NULL GROUP BY market HAVING count(activity_date) > 0
