WITH RECURSIVE edges AS (
    SELECT seller_id, buyer_id,
        sum(lot_price)::DOUBLE / sum(sum(lot_price)) OVER (PARTITION BY seller_id) AS share
    FROM {{plans/sales}}
    WHERE lot_price > 0 AND seller_id <> buyer_id
    GROUP BY seller_id, buyer_id
), nodes AS (
    SELECT client_id, count(*) OVER () AS n
    FROM (SELECT seller_id AS client_id FROM edges UNION SELECT buyer_id FROM edges)
), scores AS (
    SELECT 0 AS iteration, client_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT (SELECT max(iteration) + 1 FROM scores), client_id,
        0.15 / n + 0.85 * coalesce(passed, 0) + 0.85 / n * (
            SELECT coalesce(sum(score), 0)
            FROM scores ANTI JOIN edges ON seller_id = scores.client_id
        )
    FROM nodes
    LEFT JOIN (
        SELECT buyer_id, sum(score * share) AS passed
        FROM scores JOIN edges ON seller_id = client_id
        GROUP BY buyer_id
    ) ON buyer_id = client_id
    WHERE (SELECT max(iteration) FROM scores) < 20
)
SELECT client_id, score FROM scores WHERE iteration = 20
