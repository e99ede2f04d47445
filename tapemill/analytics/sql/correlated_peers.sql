WITH industries AS (
    SELECT symbol, last(industry ORDER BY ingested_at, raw_id) AS industry
    FROM (${stage_company_overview})
    WHERE industry IS NOT NULL
    GROUP BY symbol
)
SELECT p.symbol, peer,
    row_number() OVER (PARTITION BY p.symbol ORDER BY round(correlation, 10) DESC, peer)::INT
        AS place,
    a.industry, common_days, correlation
FROM (${pair_correlations}) p
JOIN industries a ON a.symbol = p.symbol
JOIN industries b ON b.symbol = p.peer AND b.industry = a.industry
QUALIFY place <= 5
