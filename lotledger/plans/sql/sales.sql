-- Every sold lot in compared spelling, with its date, seller and buyer where they can be found.
SELECT l.* REPLACE (
        upper(rtrim(session_id, ' ')) AS session_id,
        upper(rtrim(agent_id, ' ')) AS agent_id,
        breed_key AS breed
    ),
    s.client_id AS seller_id, b.client_id AS buyer_id,
    coalesce(s.on_file, false) AS seller_on_file, coalesce(b.on_file, false) AS buyer_on_file
FROM {{plans/dated_lots}} l
LEFT JOIN {{plans/holders}} s ON s.day_id = l.day_id AND s.client_no = l.seller_no
LEFT JOIN {{plans/holders}} b ON b.day_id = l.day_id AND b.client_no = l.buyer_no
WHERE lot_price IS NOT NULL
