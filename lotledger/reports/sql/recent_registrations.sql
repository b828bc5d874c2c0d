SELECT day_id, client_no, client_id, sale_date
FROM {{plans/attendances}}
WHERE sale_date BETWEEN TIMESTAMP '2020-09-27 10:00:00' - INTERVAL 1 YEAR
    AND TIMESTAMP '2020-09-27 10:00:00'
