SELECT table_name, symbol, timezone('UTC', ingested_at)::DATE AS ingest_date,
    count(*) AS documents, count(DISTINCT id) AS distinct_ids,
    sum(coalesce(len(json_keys(d)), 0))::BIGINT AS top_level_keys,
    max(ingested_at) AS last_ingested_at
FROM (${bronze_documents})
GROUP BY ALL
