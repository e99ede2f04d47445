SELECT symbol, trade_date, fetched_rows, fetched_volume, bars, bar_volume,
    fetched_volume / nullif(bar_volume, 0) AS inflation
FROM (
    SELECT symbol, ts::DATE AS trade_date, count(*) AS fetched_rows,
        sum(volume)::BIGINT AS fetched_volume
    FROM staged_bars GROUP BY ALL
)
JOIN (
    SELECT symbol, trade_date, count(*) AS bars, sum(volume)::BIGINT AS bar_volume
    FROM (${current_bars}) GROUP BY ALL
) USING (symbol, trade_date)
