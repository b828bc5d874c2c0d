-- The accounts of both levels that the lots post to.
SELECT 'registration' AS level, day_id, client_no, NULL::VARCHAR AS client_id, sold, bought
FROM {{plans/posted_balances}}
UNION
SELECT 'client', NULL, NULL, client_id, total_sold, total_bought FROM {{plans/posted_balances}}
