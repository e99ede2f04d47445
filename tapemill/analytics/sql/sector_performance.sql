WITH members AS (
    SELECT sector, trade_date, growth, market_cap
    FROM (${daily_closes}) c
    ASOF JOIN (${counted_profiles}) p ON p.symbol = c.symbol AND trade_date::TIMESTAMP > known_at
), days AS (
    SELECT sector, trade_date, count(*) AS members, count(*) FILTER (growth > 1) AS advancers,
        sum((growth - 1) * market_cap) / sum(market_cap) AS sector_return
    FROM members
    WHERE growth IS NOT NULL AND sector IS NOT NULL AND market_cap > 0
    GROUP BY ALL
)
SELECT *,
    100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM days
