WITH sales AS (FROM {{plans/sales}} WHERE sale_date IS NOT NULL), by_date AS (
    SELECT client_id, sale_date, count(sale) AS lots_sold, count(purchase) AS lots_bought,
        coalesce(sum(sale), 0)::DECIMAL(18, 2) AS sold,
        coalesce(sum(purchase), 0)::DECIMAL(18, 2) AS bought
    FROM (
        SELECT seller_id AS client_id, sale_date, lot_price AS sale, NULL AS purchase
        FROM sales WHERE seller_on_file
        UNION ALL
        SELECT buyer_id, sale_date, NULL, lot_price FROM sales WHERE buyer_on_file
    )
    GROUP BY ALL
)
SELECT *,
    sum(sold - bought) OVER (PARTITION BY client_id ORDER BY sale_date)::DECIMAL(18, 2) AS balance
FROM by_date
