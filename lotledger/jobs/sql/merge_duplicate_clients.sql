WITH RECURSIVE pairs AS MATERIALIZED (
    FROM {{audits/duplicate_clients}}
), reached AS (
    SELECT client_id, client_id AS other FROM {{plans/clients}}
    UNION
    SELECT client_id, if(client_a = other, client_b, client_a)
    FROM reached JOIN pairs ON other IN (client_a, client_b)
), members AS (
    SELECT client_id, min(other) AS survivor_id FROM reached GROUP BY client_id
), held AS (
    SELECT client_id, count(*) AS numbers FROM {{plans/holders}} GROUP BY client_id
)
SELECT survivor_id AS client_id, max(full_name) FILTER (client_id = survivor_id) AS full_name,
    count(*) AS members, coalesce(sum(numbers), 0)::BIGINT AS registrations,
    sum(sold)::DECIMAL(18, 2) AS total_sold, sum(bought)::DECIMAL(18, 2) AS total_bought,
    sum(recounted.attended)::BIGINT AS attended
FROM members
JOIN {{plans/clients}} USING (client_id)
JOIN {{jobs/attendance_trailing_year}} recounted USING (client_id)
LEFT JOIN held USING (client_id)
LEFT JOIN {{plans/stored_accounts}} USING (client_id)
GROUP BY survivor_id
