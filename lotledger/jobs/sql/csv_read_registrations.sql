SELECT upload_id, line_no, day_id, client_id, client_no
FROM {{sources/client_lines}}
WHERE reason IS NULL
