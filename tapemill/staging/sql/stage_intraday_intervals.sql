WITH texts AS (
    SELECT *, [
        (${numeric_text})
        FOR text IN [entry ->> '1. open', entry ->> '2. high', entry ->> '3. low',
            entry ->> '4. close', entry ->> '5. volume']
    ] AS numbers
    FROM (${intraday_entries})
    WHERE ts IS NOT NULL
)
SELECT raw_id, bar_interval, symbol, ts,
    TRY_CAST(numbers[1] AS DECIMAL(18, 4)) AS open_price,
    TRY_CAST(numbers[2] AS DECIMAL(18, 4)) AS high_price,
    TRY_CAST(numbers[3] AS DECIMAL(18, 4)) AS low_price,
    TRY_CAST(numbers[4] AS DECIMAL(18, 4)) AS close_price,
    TRY_CAST(TRY_CAST(numbers[5] AS DECIMAL(19, 0)) AS BIGINT) AS volume,
    ingested_at
FROM texts
