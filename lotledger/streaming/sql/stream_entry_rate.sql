SELECT session_id, time_bucket(INTERVAL 15 MINUTE, changed_at) AS window_start,
    count(*) FILTER (op = 'insert') AS inserts,
    count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (received_at > changed_at + INTERVAL 15 MINUTE) AS late
FROM {{plans/priced_changes}}
GROUP BY ALL
