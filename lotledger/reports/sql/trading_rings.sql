-- An id spreads along links to greater ids only, which is enough for a ring's least to reach all.
WITH RECURSIVE links AS (
    SELECT seller_id AS client_id, buyer_id AS partner FROM {{reports/trading_pairs}} WHERE mutual
), reached AS (
    SELECT client_id, client_id AS origin FROM links
    UNION
    SELECT partner, origin FROM reached JOIN links USING (client_id) WHERE origin < partner
), members AS (
    SELECT client_id, min(origin) AS ring_id FROM reached GROUP BY client_id
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size,
    (SELECT count(*) FROM links WHERE links.client_id = members.client_id) AS partners
FROM members
