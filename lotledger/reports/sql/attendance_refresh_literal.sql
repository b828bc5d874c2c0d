WITH counted AS (
    SELECT upper(rtrim(client_id, ' ')) AS client_id,
        last(client_no ORDER BY day_id, client_no) AS counted_no
    FROM registration_changes
    WHERE op = 'update'
    GROUP BY 1
)
SELECT client_id, counted_no,
    (
        SELECT count(*)
        FROM {{jobs/apply_registration_changes}} JOIN sale_days USING (day_id)
        WHERE client_no = counted_no AND sale_date BETWEEN '2019-09-28' AND '2020-09-27'
    ) AS attended
FROM {{plans/clients}} LEFT JOIN counted USING (client_id)
