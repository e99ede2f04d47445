WITH bars AS (${current_bars}), grid AS (
    SELECT DISTINCT symbol, trade_date + TIME '09:35' + to_minutes(5 * step) AS grid_ts
    FROM (SELECT DISTINCT symbol, trade_date FROM bars), range(78) steps(step)
)
SELECT grid.symbol, grid_ts, close_price AS price, ts AS price_ts
FROM grid
ASOF LEFT JOIN (SELECT * FROM bars WHERE close_price > 0) priced
    ON priced.symbol = grid.symbol AND grid_ts > ts
