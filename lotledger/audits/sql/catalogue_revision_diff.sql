WITH resent AS (
    SELECT min(upload_id) AS first_id, max(upload_id) AS last_id
    FROM upload_files
    GROUP BY day_id, kind
    HAVING count(*) > 1
), entries AS (
    FROM {{sources/catalogue_lines}}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id, lot_no ORDER BY line_no) = 1
), compared AS (
    SELECT day_id, kind AS species, lot_no,
        CASE WHEN a.upload_id IS NULL THEN 'added' WHEN b.upload_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(
            ',',
            if(a.seller_no IS DISTINCT FROM b.seller_no, 'seller_no', NULL),
            if(a.agent_id IS DISTINCT FROM b.agent_id, 'agent_id', NULL),
            if(a.auctioneer_id IS DISTINCT FROM b.auctioneer_id, 'auctioneer_id', NULL),
            if(a.breed IS DISTINCT FROM b.breed, 'breed', NULL),
            if(a.sex IS DISTINCT FROM b.sex, 'sex', NULL),
            if(a.age IS DISTINCT FROM b.age, 'age', NULL),
            if(a.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
            if(a.reserve IS DISTINCT FROM b.reserve, 'reserve', NULL)
        ) END AS fields
    FROM (FROM entries SEMI JOIN resent ON upload_id = first_id) a
    FULL JOIN (FROM entries SEMI JOIN resent ON upload_id = last_id) b USING (day_id, kind, lot_no)
)
SELECT * FROM compared WHERE fields IS DISTINCT FROM ''
