SELECT day_id, sum(lot_price)::DECIMAL(18, 2) AS turnover,
    coalesce(sum(lot_price) FILTER (seller_on_file), 0)::DECIMAL(18, 2) AS credited,
    coalesce(sum(lot_price) FILTER (buyer_on_file), 0)::DECIMAL(18, 2) AS charged,
    (credited - charged)::DECIMAL(18, 2) AS difference,
    count(*) FILTER (NOT seller_on_file OR NOT buyer_on_file) AS unposted_lots
FROM {{plans/sales}}
GROUP BY day_id
