SELECT session_id, lot_no, count(*) AS copies, count(DISTINCT lot) AS versions,
    count(lot_price) AS priced_copies,
    coalesce(sum(lot_price) - max(lot_price), 0)::DECIMAL(18, 2) AS excess_price
FROM (SELECT * REPLACE (upper(rtrim(session_id, ' ')) AS session_id) FROM lots) lot
GROUP BY session_id, lot_no
HAVING copies > 1
