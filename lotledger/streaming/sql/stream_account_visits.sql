WITH events AS (
    SELECT *, logged_at > lag(logged_at) OVER account + INTERVAL 30 MINUTE AS starts_visit
    FROM (SELECT DISTINCT * FROM access_log WHERE principal IS NOT NULL)
    WINDOW account AS (PARTITION BY principal ORDER BY logged_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (starts_visit) OVER (PARTITION BY principal ORDER BY logged_at) AS visit
    FROM events
)
SELECT principal, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS events,
    count(*) FILTER (upper(action_name) IN ('INSERT', 'UPDATE', 'DELETE')) AS writes
FROM numbered
GROUP BY principal, visit
