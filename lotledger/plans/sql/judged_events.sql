-- Each event once, with whether and how it was allowed.
SELECT DISTINCT event_id, logged_at, principal,
    upper(action_name) AS action_name, lower(object_name) AS object_name,
    hops IS NOT NULL AS allowed,
    CASE WHEN hops = 0 THEN 'direct' WHEN hops > 0 THEN 'role' END AS via
FROM access_log
LEFT JOIN (
    SELECT event_id, min(hops) AS hops FROM {{plans/covered_events}} GROUP BY event_id
) USING (event_id)
