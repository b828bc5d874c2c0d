SELECT upload_id, line_no, day_id, lot_no, seller_no, agent_id, auctioneer_id, breed, sex, age,
    quantity, reserve, buyer_no, unit_price, passed_in
FROM {{sources/catalogue_lines}}
WHERE kind = 'sheep' AND reason IS NULL
