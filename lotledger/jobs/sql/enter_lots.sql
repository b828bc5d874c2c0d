WITH stored AS (
    SELECT * REPLACE (
        upper(rtrim(session_id, ' ')) AS session_id,
        upper(rtrim(agent_id, ' ')) AS agent_id,
        upper(rtrim(auctioneer_id, ' ')) AS auctioneer_id
    )
    FROM lots
)
FROM stored
UNION ALL
FROM {{plans/typed_lot}} ANTI JOIN stored USING (session_id, lot_no)
