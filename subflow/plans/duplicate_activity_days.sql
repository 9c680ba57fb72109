-- Market-days with more than one row.
WITH keyed AS (
    SELECT *, CAST(activity_date AS DATE) AS day FROM activity WHERE market IS NOT NULL AND activity_date IS NOT NULL
),
groups AS (
    SELECT market, day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT feed) AS BIGINT) AS feeds,
           CAST(sum(total_subscribers) AS BIGINT) AS total_subscribers
    FROM keyed GROUP BY market, day HAVING count(*) > 1
),
distinct_rows AS (
    SELECT market, day, count(*) AS n FROM (SELECT DISTINCT * FROM keyed) GROUP BY market, day
)
SELECT g.market, g.day, g.rows, g.feeds, CAST(g.rows - d.n AS BIGINT) AS exact_repeats, g.total_subscribers
FROM groups g JOIN distinct_rows d ON g.market = d.market AND g.day = d.day
