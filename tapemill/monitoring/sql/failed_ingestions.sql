SELECT DISTINCT request_id, pos, symbol, data_type, ingested_at,
    regexp_replace(error_text, 'apikey=[^&''"[:space:]]*', 'apikey=***', 'g') AS error_text
FROM ingestion_log
WHERE NOT success
