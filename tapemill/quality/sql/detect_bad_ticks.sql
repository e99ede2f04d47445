WITH around AS (
    SELECT symbol, ts, close_price,
        median(close_price::DECIMAL(24, 5)) OVER nearby AS middle,
        count(*) OVER nearby AS neighbours
    FROM (${current_bars})
    WHERE close_price > 0
    WINDOW nearby AS (
        PARTITION BY symbol, trade_date ORDER BY ts
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT symbol, ts, close_price, middle::DOUBLE AS neighbour_median, neighbours::INT AS neighbours
FROM around
WHERE neighbours >= 4 AND abs(close_price - middle) * 10 > middle
