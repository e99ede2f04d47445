WITH placed AS (
    SELECT *, epoch_us(ingested_at) // 3600000000 - hours_back AS first_hour
    FROM (SELECT DISTINCT * FROM ingestion_log), range(24) windows(hours_back)
)
SELECT to_timestamp(first_hour * 3600) AS window_start,
    to_timestamp((first_hour + 24) * 3600) AS window_end, data_type,
    count(*) FILTER (success) AS successes, count(*) FILTER (NOT success) AS failures,
    avg(success::INT) AS success_rate
FROM placed
GROUP BY ALL
