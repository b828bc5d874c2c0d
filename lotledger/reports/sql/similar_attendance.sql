WITH days AS (
    SELECT *, count(*) OVER (PARTITION BY client_id) AS size
    FROM (SELECT DISTINCT client_id, day_id FROM {{plans/holders}} WHERE client_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS shared_days,
    shared_days / (a.size + b.size - shared_days) AS similarity
FROM days a JOIN days b ON a.day_id = b.day_id AND a.client_id < b.client_id
GROUP BY a.client_id, b.client_id, a.size, b.size
HAVING similarity >= 0.5
