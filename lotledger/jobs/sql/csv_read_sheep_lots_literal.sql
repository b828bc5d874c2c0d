SELECT upload_id, line_no, day_id, lot_no, seller_no, agent_id, auctioneer_id, breed, sex, age,
    quantity, reserve
FROM {{sources/catalogue_readings}}
WHERE kind = 'sheep' AND width = 13 AND reason IS NULL
