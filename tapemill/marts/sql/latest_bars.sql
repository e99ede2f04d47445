SELECT symbol, ts, open_price, high_price, low_price, close_price, volume, ingested_at, raw_id,
    copies
FROM (${current_bars})
JOIN (
    SELECT symbol, ts, count(DISTINCT raw_id) AS copies FROM staged_bars GROUP BY ALL
) USING (symbol, ts)
