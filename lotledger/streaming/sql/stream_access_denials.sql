SELECT principal, date_trunc('hour', logged_at) AS hour_start, count(*) AS events,
    count(*) FILTER (NOT allowed) AS denied, min(logged_at) FILTER (NOT allowed) AS first_denied
FROM {{plans/judged_events}}
WHERE principal IS NOT NULL
GROUP BY ALL
HAVING denied > 0
