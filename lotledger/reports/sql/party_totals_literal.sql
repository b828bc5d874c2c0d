SELECT role, party_no, lot_type,
    CASE WHEN lot_type <> 'both' OR count(amount) OVER (PARTITION BY role, party_no) = 3
        THEN round(amount)::BIGINT END AS total
FROM {{reports/party_sums}}
