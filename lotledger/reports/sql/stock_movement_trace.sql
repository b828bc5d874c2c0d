WITH RECURSIVE moves AS (
    FROM {{plans/sales}} WHERE sale_date IS NOT NULL AND buyer_id IS NOT NULL
), exposures AS (
    SELECT species, buyer_id, sale_date FROM moves WHERE sale_date = '2020-01-01'
    UNION
    SELECT m.species, m.buyer_id, m.sale_date
    FROM moves m
    JOIN exposures e ON e.species = m.species AND e.buyer_id = m.seller_id
        AND e.sale_date < m.sale_date
)
SELECT species, buyer_id AS client_id, min(sale_date) AS exposed_on, count(*) AS suspect_lots
FROM moves m
WHERE sale_date = '2020-01-01' OR EXISTS (
    FROM exposures e
    WHERE e.species = m.species AND e.buyer_id = m.seller_id AND e.sale_date < m.sale_date
)
GROUP BY ALL
