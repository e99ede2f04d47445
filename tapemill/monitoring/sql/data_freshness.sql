SELECT symbol, max(ingested_at) FILTER (records_loaded > 0) AS last_loaded_at,
    (epoch_us(TIMESTAMPTZ '2026-03-17 20:00:00+00') - epoch_us(last_loaded_at)) // 1000000
        AS stale_seconds,
    CASE WHEN stale_seconds < 300 THEN 'green' WHEN stale_seconds < 900 THEN 'yellow' ELSE 'red' END
        AS freshness
FROM ingestion_log
WHERE ingested_at <= TIMESTAMPTZ '2026-03-17 20:00:00+00'
GROUP BY symbol
