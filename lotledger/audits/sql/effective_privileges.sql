SELECT principal, privilege, object_name, min(hops)::INT AS hops, bool_or(grantable) AS grantable
FROM {{plans/held_rights}}
GROUP BY ALL
