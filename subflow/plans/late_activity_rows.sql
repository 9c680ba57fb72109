-- Rows loaded more than 48 hours after midnight starting their day.
SELECT activity_date, market, feed, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(CAST(activity_date AS DATE) AS TIMESTAMP))) / 3600000000) AS BIGINT) AS delay_hours
FROM activity
WHERE activity_date IS NOT NULL
  AND loaded_at > CAST(CAST(activity_date AS DATE) AS TIMESTAMP) + INTERVAL 48 HOUR
