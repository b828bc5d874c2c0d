WITH calls AS (
    SELECT DISTINCT event_id, lower(object_name) AS routine,
        if(regexp_full_match(args[1], ' *[0-9]{1,18} *'), trim(args[1]), NULL)::BIGINT AS day_id,
        if(routine = 'load_registrations', NULL, lower(rtrim(args[2], ' '))) AS lot_type
    FROM access_log
    WHERE upper(action_name) = 'EXECUTE' AND routine IN ('load_registrations', 'load_presale_lots')
), new_rows AS (
    SELECT day_id, 'clients' AS kind FROM {{jobs/load_registrations}} WHERE upload_id IS NOT NULL
    UNION ALL
    SELECT day_id, species FROM {{jobs/load_presale_lots}}
), credited AS (
    SELECT kind, (
        SELECT min(event_id) FROM calls
        WHERE calls.day_id = new_rows.day_id
            AND if(kind = 'clients', routine = 'load_registrations', lot_type IN ('both', kind))
    ) AS event_id
    FROM new_rows
)
SELECT event_id, routine, day_id,
    CASE
        WHEN day_id IS NULL THEN 'bad_day'
        WHEN routine = 'load_registrations' OR lot_type IN ('both', 'cattle', 'sheep') THEN 'ok'
        ELSE 'unknown_type'
    END AS status,
    count(*) FILTER (kind = 'clients') AS registrations_added,
    count(*) FILTER (kind = 'cattle') AS cattle_added,
    count(*) FILTER (kind = 'sheep') AS sheep_added
FROM calls LEFT JOIN credited USING (event_id)
GROUP BY ALL
