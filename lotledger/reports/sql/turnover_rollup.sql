SELECT ['breed', 'species', 'year', 'all'][
        1 + grouping(sale_year) + grouping(species) + grouping(breed)
    ] AS level,
    sale_year, species, breed, count(*) AS lots, coalesce(sum(quantity), 0)::BIGINT AS head,
    coalesce(sum(lot_price), 0)::DECIMAL(18, 2) AS turnover, count(DISTINCT buyer_id) AS buyers
FROM (SELECT *, year(sale_date)::INT AS sale_year FROM {{plans/sales}} WHERE sale_date IS NOT NULL)
GROUP BY ROLLUP (sale_year, species, breed)
