SELECT * FROM lots WHERE NOT (upper(rtrim(session_id, ' ')) = 'C1619' AND lot_no = 101)
