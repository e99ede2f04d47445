SELECT symbol, ts, trade_date, close_price,
    first_value(open_price) OVER (PARTITION BY symbol, trade_date ORDER BY ts) AS day_open,
    first_value(close_price) OVER (PARTITION BY symbol, trade_date ORDER BY ts DESC) AS day_close
FROM (${current_bars})
