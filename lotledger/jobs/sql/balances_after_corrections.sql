SELECT client_id, was.total_sold AS sold_before, now.total_sold AS sold_after,
    was.total_bought AS bought_before, now.total_bought AS bought_after
FROM {{jobs/client_balances}} was
JOIN (WITH lots AS (FROM {{jobs/record_sale_results}}) FROM {{jobs/client_balances}}) now
    USING (client_id)
WHERE sold_before IS DISTINCT FROM sold_after OR bought_before IS DISTINCT FROM bought_after
