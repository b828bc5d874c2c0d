-- Every line of every uploaded file but headers and empty lines.
SELECT upload_id, line_no, day_id, kind, line
FROM (
    SELECT upload_id, day_id, kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
        FROM upload_files
    )
)
WHERE line_no > 1 AND line <> ''
