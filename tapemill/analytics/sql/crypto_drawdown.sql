WITH closes AS (
    SELECT symbol, trade_date, close_usd, count(*) OVER (PARTITION BY symbol) AS day_count,
        max(close_usd) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak
    FROM (${current_coin_days})
    WHERE close_usd > 0
), troughs AS (
    SELECT *, 1 - close_usd / peak AS depth
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, trade_date) = 1
)
SELECT t.symbol, t.day_count, t.depth AS max_drawdown,
    min(c.trade_date) FILTER (c.close_usd = t.peak) AS peak_date, t.trade_date AS trough_date,
    min(c.trade_date) FILTER (c.trade_date > t.trade_date AND c.close_usd >= t.peak)
        AS recovered_date
FROM troughs t JOIN closes c USING (symbol)
GROUP BY ALL
