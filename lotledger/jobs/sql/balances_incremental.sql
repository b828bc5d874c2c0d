WITH batch AS (FROM {{plans/inserted_lots}} WHERE lot_price IS NOT NULL)
SELECT *
FROM (WITH lots AS (FROM lots UNION ALL FROM batch) FROM {{plans/posted_balances}}) closing
WHERE EXISTS (FROM batch WHERE batch.day_id = closing.day_id AND client_no IN (seller_no, buyer_no))
