-- Each distinct request with whether it can run and the first failed rule.
WITH r AS (SELECT DISTINCT * FROM report_requests)
SELECT request_id,
       reason IS NULL AS valid, reason
FROM (
    SELECT request_id,
           CASE WHEN grain IS NULL OR grain NOT IN ('week', 'month', 'quarter') THEN 'grain'
                WHEN NOT (year_filter IS NULL OR year_filter = '' OR regexp_full_match(year_filter, '[0-9]{4}')) THEN 'year_filter'
                WHEN NOT (flow_scope IS NULL OR flow_scope IN ('market', 'all_markets')) THEN 'flow_scope'
           END AS reason
    FROM r
)
