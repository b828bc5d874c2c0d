WITH pairs AS (
    SELECT seller_id, buyer_id, count(*) AS lots, count(DISTINCT day_id) AS days_traded,
        sum(lot_price)::DECIMAL(18, 2) AS turnover
    FROM {{plans/sales}}
    WHERE seller_id <> buyer_id
    GROUP BY ALL
)
SELECT *,
    turnover::DOUBLE / nullif(sum(turnover) OVER (PARTITION BY seller_id), 0) AS seller_share,
    EXISTS (
        FROM pairs back WHERE back.seller_id = p.buyer_id AND back.buyer_id = p.seller_id
    ) AS mutual
FROM pairs p
