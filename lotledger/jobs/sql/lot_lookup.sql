SELECT *
FROM (SELECT * REPLACE (upper(rtrim(session_id, ' ')) AS session_id) FROM lots)
WHERE (session_id = 'C1619' AND lot_no = 101) OR (session_id = 'S1620' AND lot_no = 260)
