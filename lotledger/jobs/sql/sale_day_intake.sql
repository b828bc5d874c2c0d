WITH outcomes AS (
    FROM {{jobs/create_auction}}
), entries (day_id, entry, is_new) AS (
    SELECT day_id, 'day', false FROM sale_days
    UNION ALL SELECT day_id, 'session', false FROM sale_sessions
    UNION ALL SELECT day_id, species, false FROM lots
    UNION ALL SELECT day_id, 'day', true FROM outcomes WHERE outcome = 'created'
    UNION ALL SELECT day_id, 'session', true FROM outcomes WHERE cattle_session IS NOT NULL
    UNION ALL SELECT day_id, 'session', true FROM outcomes WHERE sheep_session IS NOT NULL
    UNION ALL SELECT day_id, 'number', upload_id IS NOT NULL FROM {{jobs/load_registrations}}
    UNION ALL SELECT day_id, species, true FROM {{jobs/load_presale_lots}}
)
SELECT day_id,
    coalesce(max(if(is_new, 'created', 'known')) FILTER (entry = 'day'), 'missing') AS day_state,
    count(*) FILTER (entry = 'session') AS sessions,
    count(*) FILTER (entry = 'number' AND NOT is_new) AS registrations_before,
    count(*) FILTER (entry = 'number') AS registrations_after,
    count(*) FILTER (entry = 'cattle' AND NOT is_new) AS cattle_before,
    count(*) FILTER (entry = 'cattle') AS cattle_after,
    count(*) FILTER (entry = 'sheep' AND NOT is_new) AS sheep_before,
    count(*) FILTER (entry = 'sheep') AS sheep_after
FROM entries
GROUP BY day_id
