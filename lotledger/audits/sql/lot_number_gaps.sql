SELECT session_id, lot_no + 1 AS gap_start,
    lead(lot_no) OVER (PARTITION BY session_id ORDER BY lot_no) - 1 AS gap_end,
    gap_end - lot_no AS missing
FROM (SELECT DISTINCT upper(rtrim(session_id, ' ')) AS session_id, lot_no FROM lots)
QUALIFY missing > 0
