SELECT client_id, cattle.total_sold, cattle.total_bought,
    sheep.total_sold AS missed_sold, sheep.total_bought AS missed_bought
FROM (WITH lots AS (FROM lots WHERE species = 'cattle') FROM {{jobs/client_balances}}) cattle
JOIN (WITH lots AS (FROM lots WHERE species = 'sheep') FROM {{jobs/client_balances}}) sheep
    USING (client_id)
