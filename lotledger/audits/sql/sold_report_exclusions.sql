SELECT session_id, lot_no, species, lot_price, reason
FROM {{plans/traced_lots}}
WHERE reason IS NOT NULL
