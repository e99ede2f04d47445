SELECT * FROM (
    SELECT 'staged_bars' AS table_name,
        symbol || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS key_text,
        count(*) AS copies, count(DISTINCT staged_bars) AS distinct_rows
    FROM staged_bars GROUP BY ALL
    UNION ALL
    SELECT 'ingestion_log', request_id || '|' || pos, count(*), count(DISTINCT ingestion_log)
    FROM ingestion_log GROUP BY ALL
    UNION ALL
    SELECT table_name, id::VARCHAR, count(*), count(DISTINCT (symbol, raw_data, ingested_at))
    FROM (${bronze_documents}) GROUP BY ALL
)
WHERE copies > 1
