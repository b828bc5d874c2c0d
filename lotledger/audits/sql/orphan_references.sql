WITH uses (link, target, day_id, value) AS (
    SELECT 'sale_sessions.day_id', 'day', 0, day_id::VARCHAR FROM sale_sessions
    UNION ALL SELECT 'registrations.day_id', 'day', 0, day_id FROM registrations
    UNION ALL SELECT 'registrations.client_id', 'client', 0, client_id FROM registrations
    UNION ALL SELECT 'lots.day_id', 'day', 0, day_id FROM lots
    UNION ALL SELECT 'lots.session_id', 'session', 0, session_id FROM lots
    UNION ALL SELECT 'lots.agent_id', 'agent', 0, agent_id FROM lots
    UNION ALL SELECT 'lots.auctioneer_id', 'agent', 0, auctioneer_id FROM lots
    UNION ALL SELECT 'lots.seller_no', 'number', day_id, seller_no FROM lots
    UNION ALL SELECT 'lots.buyer_no', 'number', day_id, buyer_no FROM lots
), targets (target, day_id, value) AS (
    SELECT 'day', 0, day_id::VARCHAR FROM sale_days
    UNION ALL SELECT 'client', 0, client_id FROM yard_clients
    UNION ALL SELECT 'session', 0, session_id FROM sale_sessions
    UNION ALL SELECT 'agent', 0, agent_id FROM agents
    UNION ALL SELECT 'number', day_id, client_no FROM registrations
)
SELECT link, count(u.target) AS row_count, count(u.target) - count(u.value) AS nulls,
    count(u.value) - count(t.value) AS orphans,
    count(DISTINCT (u.day_id, upper(rtrim(u.value, ' '))))
        FILTER (u.value IS NOT NULL AND t.value IS NULL) AS missing_keys
FROM unnest([
    'sale_sessions.day_id', 'registrations.day_id', 'registrations.client_id', 'lots.day_id',
    'lots.session_id', 'lots.agent_id', 'lots.auctioneer_id', 'lots.seller_no', 'lots.buyer_no'
]) AS links (link)
LEFT JOIN uses u USING (link)
LEFT JOIN targets t ON t.target = u.target AND t.day_id = u.day_id
    AND upper(rtrim(t.value, ' ')) = upper(rtrim(u.value, ' '))
GROUP BY link
