WITH new_days AS (
    SELECT day_id::BIGINT AS day_id, DATE '2020-09-27' AS sale_date
    FROM (VALUES (1621), (1600)) calls (day_id) ANTI JOIN sale_days USING (day_id)
), stored AS (
    SELECT upper(rtrim(session_id, ' ')) AS session_id, day_id, species, start_time
    FROM sale_sessions
), wanted AS (
    SELECT initial || day_id AS session_id, day_id, species, '10:00:00'
    FROM new_days, (VALUES ('C', 'cattle'), ('S', 'sheep')) kinds (initial, species)
)
SELECT *
FROM (FROM sale_days UNION ALL FROM new_days)
LEFT JOIN (FROM stored UNION ALL FROM wanted ANTI JOIN stored USING (session_id)) USING (day_id)
