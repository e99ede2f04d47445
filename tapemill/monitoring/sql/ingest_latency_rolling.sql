SELECT *, count(*) OVER last_hour AS window_calls,
    avg(latency_seconds) OVER last_hour AS rolling_mean_seconds
FROM (${timed_loads})
WINDOW last_hour AS (
    PARTITION BY data_type, symbol ORDER BY epoch_us(ingested_at)
    RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW
)
