-- Every registration with its client's compared id, whether they are on file, and its date.
SELECT r.day_id, r.client_no, upper(rtrim(r.client_id, ' ')) AS client_id,
    c.client_id IS NOT NULL AS on_file, c.full_name, d.sale_date
FROM registrations r
LEFT JOIN yard_clients c ON upper(rtrim(c.client_id, ' ')) = upper(rtrim(r.client_id, ' '))
LEFT JOIN sale_days d ON d.day_id = r.day_id
