-- The lines of client files with their values, and the reason if they are invalid.
SELECT upload_id, line_no, day_id, kind, line,
    upper(id) AS client_id,
    try_cast(number AS BIGINT) AS client_no,
    CASE
        WHEN len(fields) <> 2 THEN 'layout'
        WHEN length(id) NOT BETWEEN 1 AND 5 OR id = '\N' THEN 'client_id'
        WHEN (regexp_full_match(number, '[+-]?[0-9]+') AND client_no BETWEEN 0 AND 65535)
            IS NOT TRUE THEN 'client_no'
    END AS reason
FROM (
    SELECT *, string_split(line, ',') AS fields,
        trim(fields[1], ' ') AS id, trim(fields[2], ' ') AS number
    FROM {{sources/data_lines}}
    WHERE kind = 'clients'
)
