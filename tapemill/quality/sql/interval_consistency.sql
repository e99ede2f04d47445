WITH bars AS (
    SELECT * FROM (${stage_intraday_intervals})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_interval, ts ORDER BY ingested_at DESC, raw_id DESC
    ) = 1
)
SELECT b.symbol, b.bar_interval, b.ts, b.volume, count(m.ts) AS minute_bars,
    sum(m.volume)::BIGINT AS minute_volume, b.volume = sum(m.volume) AS agrees
FROM (SELECT * FROM bars WHERE bar_interval <> '1min') b
LEFT JOIN (SELECT * FROM bars WHERE bar_interval = '1min') m
    ON m.symbol = b.symbol AND m.ts >= b.ts
    AND m.ts < b.ts + to_minutes(replace(b.bar_interval, 'min', '')::INT)
GROUP BY 1, 2, 3, 4
