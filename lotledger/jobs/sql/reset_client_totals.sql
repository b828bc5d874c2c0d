WITH chosen AS (FROM {{plans/holders}} WHERE day_id = 1619 AND client_no IN (56, 57))
SELECT * REPLACE (
    if(was_reset, NULL, total_sold) AS total_sold, if(was_reset, NULL, total_bought) AS total_bought
)
FROM (
    SELECT *, EXISTS (FROM chosen WHERE chosen.client_id = c.client_id) AS was_reset
    FROM {{jobs/client_balances}} c
)
