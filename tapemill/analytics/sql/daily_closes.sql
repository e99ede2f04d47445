-- Each symbol's last positive close per date, and its growth since the close before.
SELECT symbol, trade_date, arg_max(close_price, ts) AS close_price,
    arg_max(close_ticks, ts)
        / lag(arg_max(close_ticks, ts)) OVER (PARTITION BY symbol ORDER BY trade_date) AS growth
FROM (${current_bars})
WHERE close_price > 0
GROUP BY symbol, trade_date
