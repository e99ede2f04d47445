-- The result of each call of each valid request.
SELECT c.request_id, c.pos, c.symbol, c.data_type, coalesce(outcome = 'ok', false) AS success,
    (success AND length(c.symbol) <= 10)::BIGINT AS records_loaded,
    coalesce(finished_at, submitted_at) AS ingested_at
FROM (${expand_requests}) c
JOIN ingest_requests r USING (request_id)
LEFT JOIN (${deciding_attempts}) d ON d.request_id = c.request_id AND d.pos = c.pos
