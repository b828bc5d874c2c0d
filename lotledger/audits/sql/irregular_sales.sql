SELECT session_id, lot_no, lot_price,
    (seller_no = buyer_no OR s.client_id = b.client_id) IS TRUE AS own_lot,
    (unit_price < reserve) IS TRUE AS below_reserve,
    passed_in IS TRUE AS passed_in_sold,
    buyer_no IS NULL AS no_buyer
FROM lots l
LEFT JOIN {{plans/holders}} s ON s.day_id = l.day_id AND s.client_no = l.seller_no
LEFT JOIN {{plans/holders}} b ON b.day_id = l.day_id AND b.client_no = l.buyer_no
WHERE lot_price IS NOT NULL AND (own_lot OR below_reserve OR passed_in_sold OR no_buyer)
