-- Market spellings without a row in the region table, with the only official name of the same canonical form.
WITH names AS (
    SELECT DISTINCT market_name, lower(trim(regexp_replace(nfc_normalize(spelling), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'))) AS canonical
    FROM (SELECT market_name, unnest([market, market_name]) AS spelling FROM market_regions WHERE market_name IS NOT NULL)
),
forms AS (SELECT canonical, count(*) AS candidates, max(market_name) AS name FROM names GROUP BY ALL),
texts AS (
    SELECT market, lower(trim(regexp_replace(nfc_normalize(market), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'))) AS canonical, count(*) AS rows
    FROM activity WHERE market IS NOT NULL AND market NOT IN (SELECT market FROM market_regions) GROUP BY ALL
)
SELECT t.market, t.canonical, t.rows, coalesce(f.candidates, 0) AS candidates,
       CASE WHEN f.candidates = 1 THEN f.name END AS proposed_name,
       CASE WHEN f.candidates = 1 THEN (SELECT max(region) FROM market_regions WHERE market_name = f.name HAVING count(DISTINCT region) = 1) END AS proposed_region
FROM texts t LEFT JOIN forms f USING (canonical)
