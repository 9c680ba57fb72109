-- Maximal runs of missing days inside each market's range.
WITH days AS (
    SELECT DISTINCT market, CAST(activity_date AS DATE) AS day FROM activity
    WHERE market IS NOT NULL AND activity_date IS NOT NULL
),
stepped AS (SELECT market, day, lag(day) OVER (PARTITION BY market ORDER BY day) AS prev FROM days)
SELECT market, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(datediff('day', prev, day) - 1 AS INT) AS gap_days
FROM stepped WHERE datediff('day', prev, day) > 1
