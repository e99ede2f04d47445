WITH closes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS day
    FROM (${daily_closes})
)
SELECT symbol, trade_date, close_price, ln(growth) AS log_return,
    CASE WHEN day >= 5 THEN avg(close_price) OVER (in_order ROWS 4 PRECEDING) END AS mean_5,
    CASE WHEN day >= 20 THEN avg(close_price) OVER (in_order ROWS 19 PRECEDING) END AS mean_20,
    CASE WHEN day >= 21 THEN stddev_samp(ln(growth)) OVER (in_order ROWS 19 PRECEDING) END
        AS volatility_20
FROM closes
WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
