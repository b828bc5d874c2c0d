-- Each grant with every principal that holds it, along every chain of roles without a loop.
WITH RECURSIVE chains AS (
    SELECT DISTINCT grantee AS principal, grantee, [grantee] AS path FROM access_grants
    UNION
    SELECT principal, object_name, list_append(path, object_name)
    FROM chains JOIN access_grants USING (grantee)
    WHERE upper(privilege) = 'ROLE' AND NOT list_contains(path, object_name)
)
SELECT principal, grantee, upper(privilege) AS privilege, lower(object_name) AS object_name,
    len(path) - 1 AS hops, grantable
FROM chains JOIN access_grants USING (grantee)
WHERE upper(privilege) <> 'ROLE'
