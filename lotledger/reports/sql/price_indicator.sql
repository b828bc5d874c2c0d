WITH taken AS (
    SELECT *, quantity * if(species = 'cattle', avg_weight, 1) AS units
    FROM {{plans/sales}}
    WHERE sale_date IS NOT NULL AND units > 0
), calendar AS (
    SELECT species,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS price_date
    FROM taken
    GROUP BY species
)
SELECT c.species, price_date, count(lot_price) AS lots,
    coalesce(sum(lot_price), 0)::DECIMAL(18, 2) AS turnover,
    sum(lot_price)::DOUBLE / sum(units) AS indicator
FROM calendar c
LEFT JOIN taken t ON t.species = c.species AND sale_date BETWEEN price_date - 6 AND price_date
GROUP BY ALL
