SELECT request_id, pos, d.symbol, data_type, outcome = 'ok' AS success,
    (bronze_table IS NOT NULL)::BIGINT AS records_loaded, bronze_table, finished_at AS ingested_at
FROM (${deciding_attempts}) d
LEFT JOIN (${route_payloads}) USING (request_id, pos)
