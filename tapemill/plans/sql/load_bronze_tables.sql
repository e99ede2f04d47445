WITH stored AS (
    SELECT table_name, symbol, d, ingested_at FROM (${bronze_documents})
    UNION ALL
    SELECT bronze_table, r.symbol, body::JSON, ingested_at
    FROM (${route_payloads}) r JOIN (${deciding_attempts}) USING (request_id, pos)
)
SELECT table_name, symbol, timezone('UTC', ingested_at)::DATE AS ingest_date,
    count(*) AS documents, count(*) AS distinct_ids,
    sum(coalesce(len(json_keys(d)), 0))::BIGINT AS top_level_keys,
    max(ingested_at) AS last_ingested_at
FROM stored
GROUP BY ALL
