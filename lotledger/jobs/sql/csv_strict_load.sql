SELECT upload_id, kind,
    CASE
        WHEN data_lines = 0 THEN 'empty'
        WHEN bad_lines = 0 THEN 'clean'
        WHEN kind = 'sheep' THEN 'failed'
        ELSE 'partial'
    END AS status,
    data_lines, bad_lines, first_bad_line,
    if(status = 'failed', 0, data_lines - bad_lines) AS staged_lines
FROM (
    SELECT upload_id, f.kind, count(line_no) AS data_lines, count(reason) AS bad_lines,
        min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM upload_files f LEFT JOIN {{sources/judged_lines}} USING (upload_id)
    GROUP BY ALL
)
