-- Each catalogue line read in the layout of its species.
SELECT *, if(kind = 'cattle', 'C', 'S') || day_id AS session_id
FROM {{sources/catalogue_readings}}
WHERE width = if(kind = 'cattle', 13, 12)
