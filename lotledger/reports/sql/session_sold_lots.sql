SELECT * FROM lots
WHERE lot_price IS NOT NULL AND upper(rtrim(session_id, ' ')) IN ('C1619', 'S1619')
