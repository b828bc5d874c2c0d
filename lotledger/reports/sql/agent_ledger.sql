SELECT agent_id, sale_date, session_id, lot_no, lot_price,
    sum(lot_price) OVER (
        PARTITION BY agent_id ORDER BY sale_date, session_id, lot_no
    )::DECIMAL(18, 2) AS running_total
FROM {{plans/sales}}
WHERE sale_date IS NOT NULL AND agent_id IS NOT NULL
