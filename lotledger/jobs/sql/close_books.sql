WITH sale_days AS (
    FROM sale_days
    UNION ALL
    SELECT day_id, sale_date FROM {{jobs/create_auction}} WHERE outcome = 'created'
), registrations AS (
    WITH registrations AS (FROM {{jobs/load_registrations}})
    FROM {{jobs/apply_registration_changes}}
), lots AS (
    WITH lots AS (FROM lots UNION ALL FROM {{jobs/load_presale_lots}})
    FROM {{jobs/record_sale_results}}
)
SELECT * FROM {{jobs/client_balances}} JOIN {{jobs/attendance_trailing_year}} USING (client_id)
