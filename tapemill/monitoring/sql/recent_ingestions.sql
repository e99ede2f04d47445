SELECT row_number() OVER (ORDER BY ingested_at DESC, request_id, pos)::INT AS recency,
    request_id, pos, symbol, data_type, success, records_loaded, ingested_at
FROM (SELECT DISTINCT * FROM ingestion_log)
QUALIFY recency <= 100
