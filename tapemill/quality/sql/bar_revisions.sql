WITH copies AS (SELECT DISTINCT * FROM staged_bars), pairs AS (
    SELECT *, lag(copies) OVER (PARTITION BY symbol, ts ORDER BY ingested_at, raw_id) AS earlier
    FROM copies
), changes AS (
    SELECT *, concat_ws(',',
        CASE WHEN open_price IS DISTINCT FROM earlier.open_price THEN 'open_price' END,
        CASE WHEN high_price IS DISTINCT FROM earlier.high_price THEN 'high_price' END,
        CASE WHEN low_price IS DISTINCT FROM earlier.low_price THEN 'low_price' END,
        CASE WHEN close_price IS DISTINCT FROM earlier.close_price THEN 'close_price' END,
        CASE WHEN volume IS DISTINCT FROM earlier.volume THEN 'volume' END
    ) AS changed_columns
    FROM pairs
    WHERE earlier.raw_id IS NOT NULL
)
SELECT symbol, ts,
    row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at, raw_id)::INT AS revision,
    raw_id, ingested_at, changed_columns, earlier.close_price AS old_close,
    close_price AS new_close, earlier.volume AS old_volume, volume AS new_volume
FROM changes
WHERE changed_columns <> ''
