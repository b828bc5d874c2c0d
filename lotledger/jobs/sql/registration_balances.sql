SELECT day_id, client_no, client_id,
    (
        SELECT sum(lot_price) FROM lots
        WHERE lots.day_id = r.day_id AND seller_no = client_no AND on_file
    )::DECIMAL(18, 2) AS sold,
    (
        SELECT sum(lot_price) FROM lots
        WHERE lots.day_id = r.day_id AND buyer_no = client_no AND on_file
    )::DECIMAL(18, 2) AS bought
FROM {{plans/holders}} r
