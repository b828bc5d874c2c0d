WITH monthly AS (
    SELECT species, breed, date_trunc('month', sale_date)::DATE AS sale_month,
        count(*) AS lots, sum(quantity)::BIGINT AS head,
        sum(unit_price * quantity)::DOUBLE / sum(quantity) AS avg_price,
        median(unit_price::DOUBLE) AS median_price,
        min(unit_price) AS low_price, max(unit_price) AS high_price
    FROM {{plans/sales}}
    WHERE sale_date IS NOT NULL AND breed IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY ALL
)
SELECT m.*, m.avg_price / back.avg_price AS year_ratio
FROM monthly m
LEFT JOIN monthly back ON back.species = m.species AND back.breed = m.breed
    AND back.sale_month + INTERVAL 12 MONTH = m.sale_month
