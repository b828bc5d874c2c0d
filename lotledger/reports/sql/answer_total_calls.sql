WITH calls AS (
    SELECT DISTINCT event_id, replace(lower(object_name), '_total', '') AS role,
        lower(rtrim(args[1], ' ')) AS lot_type, try_cast(args[2] AS BIGINT) AS party_no,
        CASE
            WHEN coalesce(lot_type, '') NOT IN ('both', 'cattle', 'sheep') THEN 'unknown_type'
            WHEN regexp_full_match(args[2], ' *[0-9]{1,10} *') THEN 'ok'
            ELSE 'bad_number'
        END AS status
    FROM access_log
    WHERE upper(action_name) = 'EXECUTE' AND lower(object_name) IN ('seller_total', 'buyer_total')
)
SELECT event_id, role, status,
    CASE WHEN status = 'ok' THEN coalesce(amount, 0) END::DECIMAL(18, 2) AS total
FROM calls LEFT JOIN {{reports/party_sums}} USING (role, party_no, lot_type)
