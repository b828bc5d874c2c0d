SELECT session_id, count(lot_price) AS lots_sold,
    count(*) FILTER (op <> 'delete' AND lot_price IS NULL) AS lots_unsold,
    count(*) FILTER (op = 'delete') AS lots_deleted,
    coalesce(sum(lot_price), 0)::DECIMAL(18, 2) AS turnover, max(changed_at) AS last_change
FROM {{plans/last_lot_changes}}
GROUP BY session_id
