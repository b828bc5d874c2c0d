SELECT species, column_name, count(*) AS row_count, count(*) - count(value) AS nulls,
    count(DISTINCT value) AS distinct_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM lots)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (species))))
GROUP BY ALL
