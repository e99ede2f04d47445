WITH sums AS (
    SELECT *, sum(volume) OVER so_far AS traded, sum(close_ticks * volume) OVER so_far AS turnover
    FROM (${current_bars})
    WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY ts)
)
SELECT symbol, ts, close_price, traded::BIGINT AS volume_so_far, (${exact_vwap}) AS vwap
FROM sums
