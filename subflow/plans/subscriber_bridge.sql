-- Parts of the change in total subscribers between consecutive closing days.
WITH named AS (
    SELECT a.*, CAST(a.activity_date AS DATE) AS day, coalesce(m.market_name, a.market) AS name, count(*) AS copies
    FROM activity a LEFT JOIN market_regions m ON m.market = a.market
    WHERE a.activity_date IS NOT NULL GROUP BY ALL
),
closings AS (
    SELECT grain, day, lag(day) OVER (PARTITION BY grain ORDER BY day) AS before
    FROM (SELECT DISTINCT day FROM named) CROSS JOIN (VALUES ('week'), ('month'), ('quarter')) g(grain)
    WHERE CASE grain WHEN 'week' THEN dayofweek(day) = 0 WHEN 'month' THEN day = last_day(day)
                     ELSE day = last_day(day) AND month(day) % 3 = 0 END
),
series AS (
    SELECT c.grain, c.day, n.feed, n.name,
           sum(total_subscribers) FILTER (n.day = c.before) AS beginning, sum(total_subscribers) FILTER (n.day = c.day) AS ending,
           sum(total_subscribers * (copies - 1)) FILTER (n.day = c.before) AS repeated_before,
           sum(total_subscribers * (copies - 1)) FILTER (n.day = c.day) AS repeated_now,
           sum(new_subscriptions) FILTER (n.day > c.before) AS connects, sum(total_disconnects) FILTER (n.day > c.before) AS disconnects
    FROM closings c JOIN named n ON n.day BETWEEN c.before AND c.day
    GROUP BY ALL
),
sums AS (
    SELECT grain, day,
           coalesce(sum(beginning), 0) + coalesce(sum(repeated_before), 0) AS beginning_subs,
           coalesce(sum(connects) FILTER (beginning IS NOT NULL AND ending IS NOT NULL), 0) AS connects,
           coalesce(sum(disconnects) FILTER (beginning IS NOT NULL AND ending IS NOT NULL), 0) AS disconnects,
           coalesce(sum(ending) FILTER (beginning IS NULL), 0) AS joined_subs,
           coalesce(sum(beginning) FILTER (ending IS NULL), 0) AS left_subs,
           coalesce(sum(repeated_now), 0) - coalesce(sum(repeated_before), 0) AS repeated_subs,
           coalesce(sum(ending), 0) + coalesce(sum(repeated_now), 0) AS total_subscribers
    FROM series GROUP BY ALL
)
SELECT grain, CAST(year(day) AS INT) AS year,
       CAST(CASE grain WHEN 'week' THEN CAST(strftime(day, '%U') AS INT) WHEN 'month' THEN month(day) ELSE quarter(day) END AS INT) AS period,
       CAST(beginning_subs AS BIGINT) AS beginning_subs, CAST(connects AS BIGINT) AS connects, CAST(disconnects AS BIGINT) AS disconnects,
       CAST(joined_subs AS BIGINT) AS joined_subs, CAST(left_subs AS BIGINT) AS left_subs, CAST(repeated_subs AS BIGINT) AS repeated_subs,
       CAST(total_subscribers - beginning_subs - connects + disconnects - joined_subs + left_subs - repeated_subs AS BIGINT) AS unexplained,
       CAST(total_subscribers AS BIGINT) AS total_subscribers
FROM sums
