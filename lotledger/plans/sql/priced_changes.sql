-- Each lot change once, with its session respelled and the price that it books.
SELECT DISTINCT * REPLACE (
    upper(rtrim(session_id, ' ')) AS session_id,
    CASE WHEN op <> 'delete' THEN coalesce(
        lot_price,
        round(quantity::DECIMAL(20) * unit_price * if(species = 'cattle', avg_weight, 1), 2)
    ) END::DECIMAL(18, 2) AS lot_price
)
FROM lot_changes
