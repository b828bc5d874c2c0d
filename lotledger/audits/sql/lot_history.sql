WITH stored AS (
    SELECT upper(rtrim(session_id, ' ')) AS session_id, lot_no, sum(lot_price) AS stored_price
    FROM lots
    GROUP BY 1, 2
)
SELECT change_id, session_id, lot_no, row_number() OVER lot AS version, op,
    changed_at AS valid_from, lead(changed_at) OVER lot AS valid_to, buyer_no, lot_price,
    (
        coalesce(lot_price, 0) - coalesce(lag(lot_price, 1, stored_price) OVER lot, 0)
    )::DECIMAL(18, 2) AS price_delta
FROM {{plans/priced_changes}} LEFT JOIN stored USING (session_id, lot_no)
WINDOW lot AS (PARTITION BY session_id, lot_no ORDER BY changed_at, change_id)
