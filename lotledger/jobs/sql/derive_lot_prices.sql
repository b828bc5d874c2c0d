SELECT session_id, lot_no, computed_price, coalesce(stored_price, computed_price) AS lot_price,
    CASE
        WHEN stored_price = computed_price THEN 'agrees'
        WHEN stored_price <> computed_price THEN 'differs'
        WHEN stored_price IS NOT NULL THEN 'unchecked'
        WHEN computed_price IS NOT NULL THEN 'derived'
        ELSE 'unpriced'
    END AS status
FROM (
    SELECT session_id, lot_no, lot_price AS stored_price,
        round(
            quantity::DECIMAL(20) * unit_price * if(species = 'cattle', avg_weight, 1), 2
        )::DECIMAL(18, 2) AS computed_price
    FROM lots
)
