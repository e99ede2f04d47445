SELECT data_type, symbol,
    (row_number() OVER (PARTITION BY data_type ORDER BY symbol) - 1)::INT AS pos,
    count(*) AS open_failures, min(ingested_at) AS first_failed_at,
    max(ingested_at) AS last_failed_at
FROM (SELECT DISTINCT * FROM ingestion_log WHERE NOT success) failure
WHERE NOT EXISTS (
    FROM ingestion_log later
    WHERE later.success AND later.data_type = failure.data_type AND later.symbol = failure.symbol
        AND later.ingested_at > failure.ingested_at
)
GROUP BY data_type, symbol
