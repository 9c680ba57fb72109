-- Rows, columns, date range and distinct markets of activity.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE activity)) AS INT) AS columns,
       min(CAST(activity_date AS DATE)) AS earliest_day, max(CAST(activity_date AS DATE)) AS latest_day,
       CAST(count(DISTINCT market) AS BIGINT) AS markets
FROM activity
