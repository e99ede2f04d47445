SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INT AS recency,
    open_price, high_price, low_price, close_price, volume
FROM (${current_bars})
QUALIFY recency <= 100
