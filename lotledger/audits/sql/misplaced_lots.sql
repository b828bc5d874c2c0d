SELECT l.session_id, lot_no, lot_price, l.day_id, l.species,
    s.day_id AS session_day_id, s.species AS session_species
FROM lots l
JOIN sale_sessions s ON upper(rtrim(s.session_id, ' ')) = upper(rtrim(l.session_id, ' '))
WHERE l.day_id <> s.day_id OR l.species <> s.species
