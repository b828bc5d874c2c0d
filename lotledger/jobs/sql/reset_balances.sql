SELECT * REPLACE (if(was_reset, NULL, sold) AS sold, if(was_reset, NULL, bought) AS bought)
FROM (
    SELECT *, day_id = 1619 AND client_no IN (56, 57) AS was_reset
    FROM {{jobs/registration_balances}}
)
