SELECT client_id, count(*) FILTER (sale_date BETWEEN '2019-09-28' AND '2020-09-27') AS attended
FROM {{plans/clients}} LEFT JOIN {{plans/holders}} USING (client_id)
GROUP BY client_id
