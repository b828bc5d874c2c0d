SELECT *, rank() OVER (PARTITION BY sale_year, role ORDER BY turnover DESC) AS place
FROM (
    SELECT year(sale_date)::INT AS sale_year, role, upper(rtrim(a.agent_id, ' ')) AS agent_id,
        full_name, count(*) AS lots_offered, count(lot_price) AS lots_sold,
        coalesce(sum(lot_price), 0)::DECIMAL(18, 2) AS turnover
    FROM (
        SELECT sale_date, lot_price,
            unnest(['agent', 'auctioneer']) AS role, unnest([agent_id, auctioneer_id]) AS named
        FROM {{plans/dated_lots}}
    )
    JOIN agents a ON upper(rtrim(a.agent_id, ' ')) = upper(rtrim(named, ' '))
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
