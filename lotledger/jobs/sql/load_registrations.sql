SELECT *, NULL::BIGINT AS upload_id FROM registrations
UNION ALL
SELECT day_id, client_no, client_id, upload_id
FROM {{jobs/csv_read_registrations}} ANTI JOIN registrations USING (day_id, client_no)
QUALIFY row_number() OVER (PARTITION BY day_id, client_no ORDER BY upload_id, line_no) = 1
