SELECT sale_year, species, breed,
    row_number() OVER (market ORDER BY bought DESC, client_id)::INT AS place,
    client_id, full_name, lots, bought, bought::DOUBLE / nullif(sum(bought) OVER market, 0) AS share
FROM (
    SELECT year(sale_date)::INT AS sale_year, species, breed, client_id, full_name,
        count(*) AS lots, sum(lot_price)::DECIMAL(18, 2) AS bought
    FROM {{plans/sales}} JOIN {{plans/clients}} ON client_id = buyer_id
    WHERE sale_date IS NOT NULL AND breed IS NOT NULL
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY sale_year, species, breed)
QUALIFY place <= 5
