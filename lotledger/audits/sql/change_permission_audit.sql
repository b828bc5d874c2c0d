SELECT DISTINCT change_id, entered_by, op, session_id, lot_no, changed_at
FROM lot_changes
ANTI JOIN {{plans/held_rights}} ON principal = entered_by
    AND privilege IN ('ALL', upper(op)) AND object_name IN ('*', species || '_lots')
