WITH tries AS (
    SELECT request_id, run_id, data_type, CASE WHEN run_id IS NULL THEN request_id END AS by_hand,
        row_number() OVER (
            PARTITION BY run_id, data_type, by_hand ORDER BY submitted_at, request_id
        ) AS place
    FROM ingest_requests
    QUALIFY place <= 3
), calls AS (
    SELECT tries.*, pos, symbol, NOT success OR (
        run_id IS NOT NULL AND NOT EXISTS (FROM health_probes p WHERE p.run_id = tries.run_id)
    ) AS failed
    FROM tries JOIN (${call_results}) USING (request_id)
), recovered AS (
    SELECT arg_max(request_id, place) AS request_id
    FROM (SELECT * EXCLUDE (pos, symbol, failed), bool_or(failed) AS failed FROM calls GROUP BY ALL)
    GROUP BY run_id, data_type, by_hand
    HAVING bool_and(failed)
)
SELECT request_id, run_id, data_type, bar_interval, symbol,
    (row_number() OVER (PARTITION BY request_id ORDER BY min(pos)) - 1)::INT AS new_pos
FROM calls JOIN recovered USING (request_id) JOIN (${validate_requests}) USING (request_id)
WHERE failed
GROUP BY request_id, run_id, data_type, bar_interval, symbol
