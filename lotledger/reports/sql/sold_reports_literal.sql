SELECT species, breed, quantity, lot_price, buyer, buyer AS seller, agent, auctioneer
FROM {{plans/traced_lots}}
WHERE traced_but_for_seller AND year(sale_date) = 2020
