WITH lines AS (FROM {{sources/catalogue_lines}}), added AS (FROM {{jobs/load_presale_lots}})
SELECT *,
    (SELECT count(*) - count(reason) FROM lines WHERE session_id = f.session_id) AS valid_lines,
    (SELECT count(reason) FROM lines WHERE session_id = f.session_id) AS bad_lines,
    (SELECT count(*) FROM added WHERE session_id = f.session_id) AS lots_added
FROM (
    SELECT if(kind = 'cattle', 'C', 'S') || day_id AS session_id, count(*) AS files
    FROM upload_files
    WHERE kind <> 'clients'
    GROUP BY 1
) f
