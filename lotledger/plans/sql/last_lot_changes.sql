-- The change that decides each lot.
SELECT * FROM {{plans/priced_changes}}
QUALIFY row_number() OVER (
    PARTITION BY session_id, lot_no ORDER BY changed_at DESC, change_id DESC
) = 1
