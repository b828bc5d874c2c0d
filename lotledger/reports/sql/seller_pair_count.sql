-- All pairs, less those in which neither lot is the number's.
SELECT seller_no, cattle + sheep AS lots,
    (all_cattle * all_sheep - (all_cattle - cattle) * (all_sheep - sheep))::BIGINT AS pairs
FROM (
    SELECT *, sum(cattle) OVER () AS all_cattle, sum(sheep) OVER () AS all_sheep
    FROM (
        SELECT seller_no, count(*) FILTER (species = 'cattle') AS cattle,
            count(*) FILTER (species = 'sheep') AS sheep
        FROM lots
        GROUP BY seller_no
    )
)
WHERE seller_no IS NOT NULL
