WITH taken AS (
    FROM {{plans/sales}} WHERE sale_date IS NOT NULL AND breed IS NOT NULL AND unit_price > 0
), purchases AS (
    SELECT buyer_id, species, breed, sale_date AS bought_on, avg(unit_price) AS bought_price
    FROM taken
    GROUP BY ALL
)
SELECT session_id, lot_no, seller_id AS client_id, t.breed, sale_date, unit_price, bought_on,
    bought_price, (sale_date - bought_on)::INT AS days_held
FROM taken t
ASOF JOIN purchases p ON p.buyer_id = t.seller_id AND p.species = t.species AND p.breed = t.breed
    AND t.sale_date > p.bought_on
