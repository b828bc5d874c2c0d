-- The rows of both sold reports for 2020.
SELECT species, breed, quantity, lot_price, buyer, seller, agent, auctioneer
FROM {{plans/traced_lots}}
WHERE reason IS NULL AND year(sale_date) = 2020
