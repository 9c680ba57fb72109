-- Every activity row with its ten calendar columns.
SELECT activity_date, market, new_subscriptions, self_install, professional_install, total_disconnects, post_install_returns, disconnects, total_subscribers, feed, loaded_at,
       CAST(activity_date AS DATE) AS date,
       CAST(year(activity_date) AS INT) AS year,
       CAST(month(activity_date) AS INT) AS month,
       strftime(CAST(activity_date AS DATE), '%U') AS week,
       CAST(day(activity_date) AS INT) AS dom,
       CAST(isodow(activity_date) AS INT) AS day,
       CAST(day(last_day(activity_date)) AS INT) AS last_dom,
       CASE WHEN activity_date IS NULL THEN NULL WHEN day(activity_date) = day(last_day(activity_date)) THEN 1 ELSE 0 END AS is_last_dom,
       CAST(quarter(activity_date) AS INT) AS quarter,
       CASE WHEN activity_date IS NULL THEN NULL
            WHEN strftime(CAST(activity_date AS DATE), '%m-%d') IN ('03-31', '06-30', '09-30', '12-31') THEN 1 ELSE 0 END AS is_last_day_of_quarter
FROM activity
