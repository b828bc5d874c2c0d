WITH corrected AS (
    WITH lots AS (FROM {{jobs/record_sale_results}}),
        registrations AS (FROM {{jobs/apply_registration_changes}})
    FROM {{plans/sold_report}}
)
SELECT * EXCLUDE (is_before), count(*) FILTER (is_before) AS copies_before,
    count(*) FILTER (NOT is_before) AS copies_after
FROM (
    SELECT *, true AS is_before FROM {{plans/sold_report}} UNION ALL SELECT *, false FROM corrected
)
GROUP BY ALL
HAVING copies_before <> copies_after
