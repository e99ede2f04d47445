WITH marked AS (
    SELECT *, raw_data IS DISTINCT FROM
        lag(raw_data) OVER (PARTITION BY table_name, symbol ORDER BY ingested_at, id) AS starts
    FROM (${bronze_documents})
), numbered AS (
    SELECT *,
        sum(starts::INT) OVER (PARTITION BY table_name, symbol ORDER BY ingested_at, id) AS stretch
    FROM marked
)
SELECT table_name, min(id) FILTER (starts) AS id, symbol,
    replace(
        strftime(timezone('UTC', min(ingested_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''
    ) AS ingested_at_iso,
    max(ingested_at) AS last_seen_at, count(*) AS documents
FROM numbered
GROUP BY table_name, symbol, stretch
