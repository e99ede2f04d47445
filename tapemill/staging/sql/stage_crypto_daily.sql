WITH series AS (
    SELECT *, TRY_CAST(raw_data AS JSON) -> 'Time Series (Digital Currency Daily)' AS entries
    FROM raw_crypto_daily
), typed AS (
    SELECT s.id AS raw_id, symbol, ingested_at, TRY_CAST(e.key AS DATE) AS date, [
        (${finite_number})
        FOR text IN [e.value ->> '1a. open (USD)', e.value ->> '2a. high (USD)',
            e.value ->> '3a. low (USD)', e.value ->> '4a. close (USD)', e.value ->> '5. volume',
            e.value ->> '6. market cap (USD)']
    ] AS numbers
    FROM (SELECT * FROM series WHERE json_type(entries) = 'OBJECT') s, json_each(entries) e
    WHERE regexp_full_match(e.key, '\d{4}-\d\d-\d\d') AND e.key >= '0001'
)
SELECT raw_id, symbol, date::TIMESTAMP AS ts, numbers[1] AS open_usd, numbers[2] AS high_usd,
    numbers[3] AS low_usd, numbers[4] AS close_usd, numbers[5] AS volume,
    numbers[6] AS market_cap_usd, ingested_at
FROM typed
WHERE date IS NOT NULL AND list_count(numbers) = 6
