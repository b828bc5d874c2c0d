WITH visits AS (FROM {{plans/attendances}})
SELECT client_id, d.sale_date,
    count(*) FILTER (v.sale_date BETWEEN d.sale_date - INTERVAL 1 YEAR AND d.sale_date) AS attended,
    (d.sale_date - max(v.sale_date) FILTER (v.sale_date < d.sale_date))::INT AS days_since_last
FROM (SELECT DISTINCT client_id, sale_date FROM visits) d JOIN visits v USING (client_id)
GROUP BY client_id, d.sale_date
