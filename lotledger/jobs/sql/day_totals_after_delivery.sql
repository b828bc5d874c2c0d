-- Each day's totals once all that was received before "cutoff" is booked. A key's last change wins
-- whenever its file came, so this equals one load and one merge. Earlier deliveries load first.
WITH upload_files AS (
    SELECT * REPLACE (
        row_number() OVER (
            ORDER BY received_at >= '2020-10-01', received_at >= '2021-01-01', upload_id
        ) AS upload_id
    )
    FROM upload_files WHERE received_at < (FROM cutoff)
), lot_changes AS (
    FROM lot_changes WHERE received_at < (FROM cutoff)
), registration_changes AS (
    FROM registration_changes WHERE received_at < (FROM cutoff)
), registrations AS (
    WITH registrations AS (FROM {{jobs/load_registrations}})
    FROM {{jobs/apply_registration_changes}}
), lots AS (
    WITH lots AS (FROM lots UNION ALL FROM {{jobs/load_presale_lots}})
    FROM {{jobs/record_sale_results}}
)
SELECT day_id, count(client_no) AS registrations, count(DISTINCT client_id) AS clients,
    count(lot_no) AS lots, count(lot_price) AS lots_sold,
    coalesce(sum(lot_price), 0)::DECIMAL(18, 2) AS turnover
FROM (FROM registrations UNION ALL BY NAME FROM lots)
GROUP BY day_id
