WITH moves AS (
    SELECT symbol, trade_date,
        ln(close_ticks / lag(close_ticks) OVER (PARTITION BY symbol, trade_date ORDER BY ts)) AS r
    FROM (${current_bars})
    WHERE close_price > 0
)
SELECT symbol, trade_date, count(*) AS return_count, sqrt(sum(r * r)) AS realized_volatility,
    max(abs(r)) AS largest_move
FROM moves
WHERE r IS NOT NULL
GROUP BY ALL
