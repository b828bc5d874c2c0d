SELECT day_id, client_id, count(*) AS numbers, min(client_no) AS first_no, max(client_no) AS last_no
FROM {{plans/holders}}
WHERE client_id IS NOT NULL
GROUP BY ALL
HAVING numbers > 1
