-- Two names are one edit apart at most if their common start and their common end together cover
-- all but one character of the longer. Unless both are short, they then start or end alike.
WITH names AS (
    SELECT client_id, trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' ') AS name,
        length(name) AS size
    FROM {{plans/clients}}
    WHERE name <> ''
), marked AS (
    SELECT *,
        unnest(['<' || left(name, 4), '>' || right(name, 4), if(size <= 8, '=', NULL)]) AS mark
    FROM names
)
SELECT DISTINCT a.client_id AS client_a, b.client_id AS client_b,
    (a.name <> b.name)::INT AS distance
FROM marked a JOIN marked b ON a.mark = b.mark AND a.client_id < b.client_id
WHERE CASE WHEN abs(a.size - b.size) <= 1 THEN list_bool_or([
    left(a.name, kept) = left(b.name, kept)
    AND right(a.name, greatest(a.size, b.size) - kept - 1)
        = right(b.name, greatest(a.size, b.size) - kept - 1)
    FOR kept IN range(greatest(a.size, b.size))
]) END
