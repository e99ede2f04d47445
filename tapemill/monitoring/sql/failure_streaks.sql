WITH calls AS (
    SELECT *,
        count(*) FILTER (success) OVER in_order AS successes_before,
        min(ingested_at) FILTER (success) OVER (
            in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS next_success
    FROM (SELECT DISTINCT * FROM ingestion_log)
    WINDOW in_order AS (PARTITION BY data_type, symbol ORDER BY ingested_at, request_id, pos)
)
SELECT first(request_id ORDER BY ingested_at, request_id, pos) AS request_id,
    first(pos ORDER BY ingested_at, request_id, pos) AS pos, data_type, symbol,
    min(ingested_at) AS started_at, count(*) AS failures, min(next_success) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
FROM calls
WHERE NOT success
GROUP BY data_type, symbol, successes_before
