WITH entries AS (
    SELECT 'stored' AS step, * FROM {{plans/stored_accounts}}
    UNION ALL BY NAME
    (WITH lots AS (FROM {{plans/inserted_lots}}) SELECT 'fed' AS step, * FROM {{plans/fresh_accounts}})
    UNION ALL BY NAME
    (WITH lots AS (FROM {{plans/typed_lot}}) SELECT 'typed' AS step, * FROM {{plans/fresh_accounts}})
), marked AS (
    SELECT *,
        step = 'typed' OR (
            day_id = 1619 AND client_no IN (56, 57)
            OR client_id IN (
                SELECT client_id FROM {{plans/holders}} WHERE day_id = 1619 AND client_no IN (56, 57)
            )
        ) IS NOT TRUE AS outlives_reset
    FROM entries
)
SELECT level, day_id, client_no, client_id,
    (sum(sold) FILTER (outlives_reset))::DECIMAL(18, 2) AS sold,
    (sum(bought) FILTER (outlives_reset))::DECIMAL(18, 2) AS bought,
    if(bool_or(step <> 'stored'), max(recounted.attended), max(marked.attended)) AS attended
FROM marked LEFT JOIN {{jobs/attendance_trailing_year}} recounted USING (client_id)
GROUP BY level, day_id, client_no, client_id
