WITH totals AS (
    SELECT symbol, strftime(time_bucket(INTERVAL 30 MINUTE, ts), '%H:%M') AS half_hour,
        sum(volume)::BIGINT AS total_volume, count(DISTINCT trade_date) AS active_days
    FROM (${current_bars})
    WHERE volume > 0
    GROUP BY ALL
), shares AS (
    SELECT *, total_volume / sum(total_volume) OVER (PARTITION BY symbol) AS volume_share
    FROM totals
)
SELECT *, sum(volume_share) OVER (PARTITION BY symbol ORDER BY half_hour) AS cumulative_share
FROM shares
