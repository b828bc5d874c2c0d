-- The accounts of both levels as the office has kept them.
SELECT 'registration' AS level, day_id, client_no, NULL::VARCHAR AS client_id, sold, bought,
    NULL::BIGINT AS attended
FROM stored_balances
UNION ALL
SELECT 'client', NULL, NULL, upper(rtrim(client_id, ' ')), total_sold, total_bought, attended
FROM stored_totals
