SELECT upper(rtrim(s.session_id, ' ')) AS session_id, s.species, sale_date,
    count(lot_no) AS lots_offered,
    count(lot_price) AS lots_sold,
    count(*) FILTER (passed_in AND lot_price IS NULL) AS lots_passed_in,
    coalesce(sum(quantity) FILTER (lot_price IS NOT NULL), 0)::BIGINT AS head_sold,
    coalesce(sum(lot_price), 0)::DECIMAL(18, 2) AS turnover,
    lots_sold / nullif(lots_offered, 0) AS clearance,
    max(unit_price) FILTER (lot_price IS NOT NULL) AS top_unit_price
FROM sale_sessions s
LEFT JOIN sale_days USING (day_id)
LEFT JOIN lots l ON upper(rtrim(l.session_id, ' ')) = upper(rtrim(s.session_id, ' '))
GROUP BY 1, 2, 3
