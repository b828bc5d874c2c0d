SELECT species, upper(rtrim(session_id, ' ')) AS session_id, count(*) AS lots,
    min(lot_no) AS first_lot, max(lot_no) AS last_lot, sum(lot_price)::DECIMAL(18, 2) AS total_price
FROM lots
GROUP BY 1, 2
