-- Every sold lot with the names that its links lead to, and the first link that is broken.
SELECT l.*, d.sale_date,
    b.full_name AS buyer, s.full_name AS seller, a.full_name AS agent, u.full_name AS auctioneer,
    b.on_file AND a.agent_id IS NOT NULL AND u.agent_id IS NOT NULL AS traced_but_for_seller,
    CASE
        WHEN e.session_id IS NULL THEN 'session'
        WHEN d.sale_date IS NULL THEN 'day'
        WHEN b.client_no IS NULL THEN 'buyer_number'
        WHEN NOT b.on_file THEN 'buyer_client'
        WHEN s.client_no IS NULL THEN 'seller_number'
        WHEN NOT s.on_file THEN 'seller_client'
        WHEN a.agent_id IS NULL THEN 'agent'
        WHEN u.agent_id IS NULL THEN 'auctioneer'
    END AS reason
FROM lots l
LEFT JOIN sale_sessions e
    ON upper(rtrim(e.session_id, ' ')) = upper(rtrim(l.session_id, ' ')) AND e.species = l.species
LEFT JOIN sale_days d ON d.day_id = e.day_id
LEFT JOIN {{plans/holders}} b ON b.day_id = l.day_id AND b.client_no = l.buyer_no
LEFT JOIN {{plans/holders}} s ON s.day_id = l.day_id AND s.client_no = l.seller_no
LEFT JOIN agents a ON upper(rtrim(a.agent_id, ' ')) = upper(rtrim(l.agent_id, ' '))
LEFT JOIN agents u ON upper(rtrim(u.agent_id, ' ')) = upper(rtrim(l.auctioneer_id, ' '))
WHERE l.lot_price IS NOT NULL
