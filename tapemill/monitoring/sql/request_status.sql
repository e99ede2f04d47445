SELECT request_id, count(*) AS calls, count(*) FILTER (NOT success) AS failed_calls,
    bool_and(success) AS succeeded, sum(records_loaded)::BIGINT AS records_loaded,
    string_agg(symbol, ',' ORDER BY pos) FILTER (NOT success) AS failed_symbols,
    max(ingested_at) AS finished_at
FROM (SELECT DISTINCT * FROM ingestion_log)
GROUP BY request_id
