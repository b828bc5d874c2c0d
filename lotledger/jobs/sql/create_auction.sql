WITH requests AS (
    SELECT * REPLACE (coalesce(lower(rtrim(lot_type, ' ')), '') AS lot_type) FROM day_requests
), judged AS (
    SELECT *,
        CASE
            WHEN lot_type NOT IN ('both', 'cattle', 'sheep') THEN 'unknown_type'
            WHEN day_id IS NULL THEN 'no_id'
            WHEN day_id IN (SELECT day_id FROM sale_days) THEN 'exists'
            WHEN EXISTS (
                FROM requests earlier
                WHERE earlier.day_id = r.day_id AND earlier.request_id < r.request_id
                    AND earlier.lot_type IN ('both', 'cattle', 'sheep')
            ) THEN 'duplicate'
            ELSE 'created'
        END AS outcome
    FROM requests r
), taken AS (
    SELECT upper(rtrim(session_id, ' ')) FROM sale_sessions
)
SELECT request_id, day_id, sale_date, outcome,
    CASE WHEN outcome = 'created' AND lot_type <> 'sheep' AND 'C' || day_id NOT IN (FROM taken)
        THEN 'C' || day_id END AS cattle_session,
    CASE WHEN outcome = 'created' AND lot_type <> 'cattle' AND 'S' || day_id NOT IN (FROM taken)
        THEN 'S' || day_id END AS sheep_session,
    CASE WHEN outcome = 'created' THEN strftime(requested_at, '%H:%M:%S') END AS start_time
FROM judged
