WITH newest AS (SELECT * FROM health_probes ORDER BY probed_at DESC, probe_id DESC LIMIT 1)
SELECT
    if((SELECT http_status FROM newest) = 200, 'healthy', 'degraded') AS status,
    coalesce((SELECT http_status FROM newest) = 200, false) AS api_reachable,
    coalesce((SELECT warehouse_connected FROM newest), false) AS warehouse_connected,
    (SELECT probed_at FROM newest) AS probed_at,
    (SELECT max(ingested_at) FROM ingestion_log WHERE success) AS last_ingestion
