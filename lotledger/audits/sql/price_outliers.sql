SELECT session_id, lot_no, species, breed_key AS breed, sale_year, unit_price,
    median_cents / 100 AS median_price
FROM (
    SELECT *, year(sale_date)::INT AS sale_year, (unit_price * 100)::BIGINT AS cents,
        median(cents) OVER (PARTITION BY species, breed_key, sale_year) AS median_cents
    FROM {{plans/dated_lots}}
    WHERE unit_price > 0 AND breed IS NOT NULL AND sale_date IS NOT NULL
)
WHERE cents > 3 * median_cents OR 3 * cents < median_cents
