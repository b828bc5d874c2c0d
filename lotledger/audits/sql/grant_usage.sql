SELECT grantee, privilege, object_name, count(DISTINCT event_id) AS uses,
    count(DISTINCT principal) AS principals, max(logged_at) AS last_used
FROM (
    SELECT DISTINCT grantee, upper(privilege) AS privilege, lower(object_name) AS object_name
    FROM access_grants
)
LEFT JOIN {{plans/covered_events}} USING (grantee, privilege, object_name)
WHERE privilege <> 'ROLE'
GROUP BY ALL
