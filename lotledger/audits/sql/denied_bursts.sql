WITH denied AS (FROM {{plans/judged_events}} WHERE NOT allowed)
SELECT e.event_id, e.principal, e.logged_at, count(*) AS denials,
    count(DISTINCT recent.object_name) AS objects
FROM denied e
JOIN denied recent ON recent.principal = e.principal
    AND recent.logged_at BETWEEN e.logged_at - INTERVAL 5 MINUTE AND e.logged_at
GROUP BY ALL
HAVING denials >= 5
