WITH down AS (
    SELECT component, epoch_us(probed_at) // 300000000 AS slot, count(*) AS probes
    FROM health_probes, unnest(['provider', 'warehouse']) components(component)
    GROUP BY ALL
    HAVING avg(
        if(component = 'provider', http_status IS DISTINCT FROM 200, NOT warehouse_connected)::INT
    ) > 0.5
), outages AS (
    SELECT component, to_timestamp(min(slot) * 300) AS started_at,
        to_timestamp(max(slot) * 300 + 300) AS ended_at, sum(probes)::BIGINT AS probes
    FROM (SELECT *, slot - rank() OVER (PARTITION BY component ORDER BY slot) AS outage FROM down)
    GROUP BY component, outage
)
SELECT component, started_at, ended_at, probes, count(request_id) AS calls,
    count(*) FILTER (NOT success) AS failed_calls,
    count(*) FILTER (success AND records_loaded = 0) AS unloaded_calls
FROM outages
LEFT JOIN (SELECT DISTINCT * FROM ingestion_log)
    ON ingested_at >= started_at AND ingested_at < ended_at
GROUP BY ALL
