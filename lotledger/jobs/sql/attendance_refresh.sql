WITH holders AS (FROM {{plans/holders}}), opening AS (
    SELECT client_id,
        count(*) FILTER (sale_date BETWEEN '2019-07-01' AND '2020-06-30') AS stored
    FROM {{plans/clients}} LEFT JOIN holders USING (client_id)
    GROUP BY client_id
), named AS (
    SELECT upper(rtrim(client_id, ' ')) AS client_id FROM registration_changes
    UNION
    SELECT client_id FROM holders SEMI JOIN registration_changes USING (day_id, client_no)
)
SELECT opening.client_id, stored, named.client_id IS NOT NULL AS touched,
    if(touched, recounted.attended, stored) AS attended
FROM opening
JOIN {{streaming/stream_attendance}} recounted USING (client_id)
LEFT JOIN named USING (client_id)
