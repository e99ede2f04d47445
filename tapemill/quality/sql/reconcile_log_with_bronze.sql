WITH sides AS (
    SELECT data_type, symbol, ingested_at, records_loaded, 0 AS documents
    FROM (SELECT DISTINCT * FROM ingestion_log)
    UNION ALL
    SELECT data_type, symbol, ingested_at, 0, 1 FROM (${bronze_documents})
)
SELECT data_type, symbol, timezone('UTC', ingested_at)::DATE AS ingest_date,
    sum(records_loaded)::BIGINT AS logged, sum(documents)::BIGINT AS stored,
    CASE sign(stored - logged) WHEN 0 THEN 'match' WHEN 1 THEN 'extra' ELSE 'missing' END AS verdict
FROM sides
WHERE ingested_at >= TIMESTAMPTZ '2026-03-13 00:00:00+00'
GROUP BY 1, 2, 3
