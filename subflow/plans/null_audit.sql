-- Null count of every activity column.
SELECT 'activity_date' AS column, CAST(count(*) FILTER (WHERE activity_date IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'market' AS column, CAST(count(*) FILTER (WHERE market IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'new_subscriptions' AS column, CAST(count(*) FILTER (WHERE new_subscriptions IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'self_install' AS column, CAST(count(*) FILTER (WHERE self_install IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'professional_install' AS column, CAST(count(*) FILTER (WHERE professional_install IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'total_disconnects' AS column, CAST(count(*) FILTER (WHERE total_disconnects IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'post_install_returns' AS column, CAST(count(*) FILTER (WHERE post_install_returns IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'disconnects' AS column, CAST(count(*) FILTER (WHERE disconnects IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'total_subscribers' AS column, CAST(count(*) FILTER (WHERE total_subscribers IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'feed' AS column, CAST(count(*) FILTER (WHERE feed IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
UNION ALL SELECT 'loaded_at' AS column, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM activity
