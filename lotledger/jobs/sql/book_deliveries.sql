(
    WITH cutoff AS (SELECT TIMESTAMP '2020-10-01')
    SELECT 1 AS delivery, * FROM {{jobs/day_totals_after_delivery}}
) UNION ALL (
    WITH cutoff AS (SELECT TIMESTAMP '2021-01-01')
    SELECT 2, * FROM {{jobs/day_totals_after_delivery}}
) UNION ALL (
    WITH cutoff AS (SELECT TIMESTAMP 'infinity')
    SELECT 3, * FROM {{jobs/day_totals_after_delivery}}
)
