WITH visits AS (FROM {{plans/attendances}}), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT client_id, date_trunc('quarter', min(sale_date))::DATE AS cohort
        FROM visits
        GROUP BY client_id
    )
)
SELECT cohort, date_diff('quarter', cohort, sale_date)::INT AS quarters_later,
    count(DISTINCT client_id) AS active, cohort_size, active / cohort_size AS retention
FROM visits JOIN members USING (client_id)
GROUP BY cohort, quarters_later, cohort_size
