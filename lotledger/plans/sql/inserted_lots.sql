-- The lots that the feed inserts, each change once.
SELECT * EXCLUDE (change_id, op, changed_at, received_at, entered_by)
FROM {{plans/priced_changes}}
WHERE op = 'insert'
