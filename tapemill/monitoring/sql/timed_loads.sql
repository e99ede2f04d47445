-- Each call that loaded a document and has a sound start time.
SELECT DISTINCT request_id, pos, data_type, symbol, ingested_at,
    (epoch_us(ingested_at) - epoch_us(requested_at)) / 1e6 AS latency_seconds
FROM ingestion_log
WHERE records_loaded > 0 AND requested_at <= ingested_at
