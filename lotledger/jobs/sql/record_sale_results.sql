WITH deciding AS (FROM {{plans/last_lot_changes}})
SELECT * FROM (SELECT * REPLACE (upper(rtrim(session_id, ' ')) AS session_id) FROM lots)
ANTI JOIN deciding USING (session_id, lot_no)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, received_at, entered_by)
FROM deciding
WHERE op <> 'delete'
