-- Every data line of any kind, with the reason if it is invalid.
SELECT upload_id, line_no, kind, reason, line FROM {{sources/client_lines}}
UNION ALL
SELECT upload_id, line_no, kind, reason, line FROM {{sources/catalogue_lines}}
