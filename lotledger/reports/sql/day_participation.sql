SELECT day_id, count(*) AS registered,
    count(*) FILTER (offered AND NOT bought) AS only_offered,
    count(*) FILTER (bought AND NOT offered) AS only_bought,
    count(*) FILTER (offered AND bought) AS did_both,
    count(*) FILTER (NOT offered AND NOT bought) AS onlookers
FROM (
    SELECT day_id,
        EXISTS (FROM lots WHERE lots.day_id = r.day_id AND seller_no = client_no) AS offered,
        EXISTS (
            FROM lots
            WHERE lots.day_id = r.day_id AND buyer_no = client_no AND lot_price IS NOT NULL
        ) AS bought
    FROM registrations r
)
GROUP BY day_id
