SELECT * FROM {{sources/judged_lines}} WHERE reason IS NOT NULL
