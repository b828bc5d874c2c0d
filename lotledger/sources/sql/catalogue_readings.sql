-- Each catalogue line read in both widths, with its values and the reason if it is invalid.
WITH split AS (
    SELECT *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS is_sound,
        [
            nullif(nullif(trim(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ' '), ''), '\N')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS texts
    FROM {{sources/data_lines}}
    WHERE kind <> 'clients'
), aligned AS (
    SELECT *, 13 AS width, texts AS t FROM split
    UNION ALL
    SELECT *, 12, texts[1:8] || [NULL] || texts[9:] FROM split
), numbers AS (
    SELECT *,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN t] AS whole,
        [if(regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?'), x, NULL) FOR x IN t] AS plain
    FROM aligned
), typed AS (
    SELECT *,
        if(regexp_full_match(t[1], '[0-9]{1,5}'), whole[1], NULL) AS lot_no,
        try_cast(whole[2] AS USMALLINT)::BIGINT AS seller_no,
        upper(t[3]) AS agent_id,
        upper(t[4]) AS auctioneer_id,
        t[5] AS breed,
        t[6] AS sex,
        try_cast(whole[7] AS TINYINT)::INT AS age,
        try_cast(whole[8] AS TINYINT)::INT AS quantity,
        try_cast(plain[9] AS DECIMAL(6, 2)) AS avg_weight,
        try_cast(plain[10] AS DECIMAL(5, 2)) AS reserve,
        try_cast(whole[11] AS SMALLINT)::BIGINT AS buyer_no,
        try_cast(plain[12] AS DECIMAL(8, 2)) AS unit_price,
        CASE whole[13] WHEN 0 THEN false WHEN 1 THEN true END AS passed_in
    FROM numbers
)
SELECT * EXCLUDE (is_sound, texts, t, whole, plain),
    CASE
        WHEN NOT is_sound OR len(texts) <> width THEN 'layout'
        WHEN lot_no IS NULL THEN 'lot_no'
        WHEN t[2] IS NOT NULL AND seller_no IS NULL THEN 'seller_no'
        WHEN length(t[3]) > 10 THEN 'agent_id'
        WHEN length(t[4]) > 10 THEN 'auctioneer_id'
        WHEN length(t[5]) > 20 THEN 'breed'
        WHEN length(t[6]) > 1 THEN 'sex'
        WHEN t[7] IS NOT NULL AND age IS NULL THEN 'age'
        WHEN t[8] IS NOT NULL AND quantity IS NULL THEN 'quantity'
        WHEN t[10] IS NOT NULL AND reserve IS NULL THEN 'reserve'
    END AS reason
FROM typed
