SELECT session_id, lot_no, day_id, kind AS species, seller_no, agent_id, auctioneer_id, breed, sex,
    age, quantity, NULL::DECIMAL(6, 2) AS avg_weight, reserve, NULL::BIGINT AS buyer_no,
    NULL::DECIMAL(8, 2) AS unit_price, NULL::BOOLEAN AS passed_in, NULL::DECIMAL(18, 2) AS lot_price
FROM {{sources/catalogue_lines}} new
ANTI JOIN lots ON upper(rtrim(lots.session_id, ' ')) = new.session_id AND lots.lot_no = new.lot_no
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY session_id, lot_no ORDER BY upload_id, line_no) = 1
