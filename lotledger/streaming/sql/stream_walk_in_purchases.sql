SELECT DISTINCT l.change_id AS lot_change_id, r.change_id AS registration_change_id, session_id,
    lot_no, upper(rtrim(client_id, ' ')) AS client_id,
    r.changed_at > l.changed_at AS registered_after
FROM {{plans/priced_changes}} l
JOIN registration_changes r ON r.day_id = l.day_id AND r.client_no = l.buyer_no
WHERE l.op <> 'delete' AND r.op = 'insert'
    AND r.changed_at BETWEEN l.changed_at - INTERVAL 12 HOUR AND l.changed_at + INTERVAL 12 HOUR
