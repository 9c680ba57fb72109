-- Market texts sharing a canonical form (NFC, trimmed, single-spaced, lower case).
WITH names AS (
    SELECT market, CAST(count(*) AS BIGINT) AS rows,
           lower(regexp_replace(trim(nfc_normalize(market)), '\s+', ' ', 'g')) AS canonical
    FROM activity WHERE market IS NOT NULL GROUP BY market
),
counted AS (SELECT *, count(*) OVER (PARTITION BY canonical) AS variants FROM names)
SELECT canonical, market, rows, CAST(variants AS BIGINT) AS variants FROM counted WHERE variants > 1
