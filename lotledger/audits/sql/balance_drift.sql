SELECT coalesce(s.level, f.level) AS level, coalesce(s.day_id, f.day_id) AS day_id,
    coalesce(s.client_no, f.client_no) AS client_no,
    coalesce(s.client_id, f.client_id) AS client_id,
    s.sold AS stored_sold, f.sold AS fresh_sold,
    (coalesce(s.sold, 0) - coalesce(f.sold, 0))::DECIMAL(18, 2) AS sold_drift,
    s.bought AS stored_bought, f.bought AS fresh_bought,
    (coalesce(s.bought, 0) - coalesce(f.bought, 0))::DECIMAL(18, 2) AS bought_drift
FROM {{plans/stored_accounts}} s
FULL JOIN {{plans/fresh_accounts}} f
    ON s.day_id IS NOT DISTINCT FROM f.day_id
    AND s.client_no IS NOT DISTINCT FROM f.client_no
    AND s.client_id IS NOT DISTINCT FROM f.client_id
WHERE s.sold IS DISTINCT FROM f.sold OR s.bought IS DISTINCT FROM f.bought
