WITH heartbeats AS (
    SELECT run_id,
        if(first(http_status ORDER BY probed_at, probe_id) = 200, 'healthy', 'degraded') AS beat
    FROM health_probes
    GROUP BY run_id
), queued AS (
    SELECT run_id, data_type, passed,
        row_number() OVER (PARTITION BY run_id, data_type ORDER BY submitted_at, request_id)
            AS place
    FROM ingest_requests
    JOIN heartbeats USING (run_id)
    LEFT JOIN (
        SELECT request_id, bool_and(success) AS passed FROM (${call_results}) GROUP BY ALL
    ) USING (request_id)
    WHERE data_type IN ('intraday', 'crypto', 'overview')
), outcomes AS (
    SELECT run_id, data_type, min(place) FILTER (passed) AS passed_at, count(*) AS available
    FROM queued
    WHERE place <= 3
    GROUP BY ALL
)
SELECT run_id, coalesce(beat, 'missing') AS heartbeat, count(data_type) AS tasks,
    count(data_type) - count(passed_at) AS failed_tasks,
    sum(coalesce(passed_at, available, 0))::BIGINT AS tries,
    failed_tasks > 0 OR beat IS NULL AS needs_recovery
FROM (SELECT DISTINCT run_id FROM ingest_requests WHERE run_id IS NOT NULL)
LEFT JOIN heartbeats USING (run_id)
LEFT JOIN outcomes USING (run_id)
GROUP BY run_id, beat
