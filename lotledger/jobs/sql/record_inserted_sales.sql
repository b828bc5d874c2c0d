WITH lots AS (FROM {{plans/inserted_lots}})
SELECT client_id, total_sold, total_bought,
    if(coalesce(total_sold, total_bought) IS NULL, 0, attended) AS attended
FROM {{jobs/client_balances}} JOIN {{jobs/attendance_trailing_year}} USING (client_id)
