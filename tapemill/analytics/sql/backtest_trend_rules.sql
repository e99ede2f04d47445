WITH signals AS (
    SELECT symbol, fast_bars, slow_bars, ts, close_ticks,
        coalesce(lead(close_ticks) OVER in_order, close_ticks) AS next_ticks,
        row_number() OVER in_order >= slow_bars
            AND slow_bars * sum(close_ticks) OVER (in_order ROWS fast_bars - 1 PRECEDING)
            > fast_bars * sum(close_ticks) OVER (in_order ROWS slow_bars - 1 PRECEDING) AS signal
    FROM (${current_bars}), (VALUES (5, 20), (20, 60), (50, 200)) rules(fast_bars, slow_bars)
    WHERE close_price > 0
    WINDOW in_order AS (PARTITION BY symbol, fast_bars ORDER BY ts)
), stretches AS (
    SELECT *,
        count(*) FILTER (NOT signal) OVER (PARTITION BY symbol, fast_bars ORDER BY ts) AS stretch
    FROM signals
), trades AS (
    SELECT symbol, fast_bars, arg_min(next_ticks, ts) AS paid, arg_max(next_ticks, ts) AS sold
    FROM stretches WHERE signal
    GROUP BY symbol, fast_bars, stretch
), held AS (
    SELECT symbol, fast_bars, slow_bars,
        arg_max(close_ticks, ts) / arg_min(close_ticks, ts) AS hold_growth
    FROM signals GROUP BY ALL
)
SELECT symbol, fast_bars, slow_bars, count(paid) AS trades,
    count(*) FILTER (sold > paid) AS winning_trades, coalesce(product(sold / paid), 1) AS growth,
    hold_growth
FROM held LEFT JOIN trades USING (symbol, fast_bars)
GROUP BY ALL
