-- For each role, number and lot type, the sum of the prices, null if there is none.
SELECT role, party_no, lot_type, sum(lot_price) FILTER (lot_type IN (species, 'both')) AS amount
FROM (
    SELECT 'seller' AS role, seller_no AS party_no, species, lot_price FROM lots
    UNION ALL
    SELECT 'buyer', buyer_no, species, lot_price FROM lots
), unnest(['cattle', 'sheep', 'both']) AS lot_types (lot_type)
WHERE party_no IS NOT NULL
GROUP BY ALL
