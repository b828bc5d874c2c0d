WITH sales AS (FROM {{plans/sales}})
SELECT client_id, full_name,
    (SELECT sum(lot_price) FROM sales WHERE seller_id = client_id)::DECIMAL(18, 2) AS total_sold,
    (SELECT sum(lot_price) FROM sales WHERE buyer_id = client_id)::DECIMAL(18, 2) AS total_bought
FROM {{plans/clients}}
