SELECT day_id, client_no, upper(rtrim(client_id, ' ')) AS client_id, change_id
FROM (FROM registrations UNION ALL BY NAME FROM registration_changes)
QUALIFY op IS DISTINCT FROM 'delete' AND row_number() OVER (
    PARTITION BY day_id, client_no ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
