SELECT coalesce(data_type, 'all') AS data_type, grouping(data_type) = 1 AS is_total,
    count(*) FILTER (success) AS successes, count(*) FILTER (NOT success) AS failures,
    avg(success::INT) AS success_rate
FROM (SELECT DISTINCT * FROM ingestion_log)
WHERE ingested_at > TIMESTAMPTZ '2026-03-16 20:00:00+00'
    AND ingested_at <= TIMESTAMPTZ '2026-03-17 20:00:00+00'
GROUP BY ROLLUP (data_type)
