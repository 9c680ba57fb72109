-- Markets with rows in 2020 and their first and last day there.
SELECT market, min(CAST(activity_date AS DATE)) AS first_day, max(CAST(activity_date AS DATE)) AS last_day
FROM activity WHERE market IS NOT NULL AND year(activity_date) = 2020 GROUP BY market
