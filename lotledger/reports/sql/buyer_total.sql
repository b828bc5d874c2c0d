SELECT party_no AS buyer_no, lot_type, coalesce(amount, 0)::DECIMAL(18, 2) AS total
FROM {{reports/party_sums}}
WHERE role = 'buyer'
