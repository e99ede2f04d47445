WITH ratios AS (
    SELECT unnest(if(shares < 2, [shares], [shares, 1 / shares])) AS split_ratio
    FROM unnest([1.5, 2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 50]::DOUBLE[]) s(shares)
), moves AS (
    SELECT *, lag(close_price, 2) OVER in_order AS earlier,
        lag(close_price) OVER in_order AS previous, lead(close_price) OVER in_order AS later
    FROM (${daily_closes})
    WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close_price, split_ratio,
    close_price / coalesce(product(split_ratio) OVER later_days, 1) AS adjusted_close,
    split_ratio IS NOT NULL AND (earlier IS NULL OR later IS NULL) AS unconfirmed
FROM moves
LEFT JOIN ratios ON abs(previous / close_price / split_ratio - 1) <= 0.04
    AND abs(coalesce(earlier, previous) / coalesce(later, close_price) / split_ratio - 1) <= 0.12
WINDOW later_days AS (
    PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
