SELECT symbol, ingested_at AS last_loaded_at, ingested_at + INTERVAL 15 MINUTE AS stale_at,
    lead(ingested_at) OVER (PARTITION BY symbol ORDER BY ingested_at) AS resumed_at
FROM (SELECT DISTINCT symbol, ingested_at FROM ingestion_log WHERE records_loaded > 0)
QUALIFY coalesce(resumed_at, (SELECT max(ingested_at) FROM ingestion_log)) >= stale_at
