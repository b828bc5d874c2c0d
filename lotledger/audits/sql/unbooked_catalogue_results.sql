WITH newest AS (
    SELECT *,
        round(
            quantity::DECIMAL(20) * unit_price * if(kind = 'cattle', avg_weight, 1), 2
        )::DECIMAL(18, 2) AS lot_price
    FROM {{sources/catalogue_lines}}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id, lot_no ORDER BY upload_id DESC, line_no DESC
    ) = 1
)
SELECT session_id, lot_no, upload_id, line_no, buyer_no, unit_price, lot_price
FROM newest ANTI JOIN {{plans/sales}} USING (session_id, lot_no)
WHERE unit_price IS NOT NULL AND passed_in IS NOT TRUE
