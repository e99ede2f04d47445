SELECT max(ingested_at) AS last_ingestion FROM ingestion_log WHERE success
