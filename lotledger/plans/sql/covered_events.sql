-- Each event with every held grant that covers it.
SELECT event_id, logged_at, held.*
FROM access_log e JOIN {{plans/held_rights}} held USING (principal)
WHERE held.privilege IN ('ALL', upper(e.action_name))
    AND held.object_name IN ('*', lower(e.object_name))
    AND e.object_name IS NOT NULL
