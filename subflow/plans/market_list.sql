-- Distinct markets with their row counts.
SELECT market, CAST(count(*) AS BIGINT) AS rows FROM activity WHERE market IS NOT NULL GROUP BY market
