WITH series AS (
    SELECT *, TRY_CAST(raw_data AS JSON) -> 'Time Series (Digital Currency Daily)' AS entries
    FROM raw_crypto_daily, unnest(['USD', 'EUR']) m(market)
), typed AS (
    SELECT s.id AS raw_id, symbol, market, ingested_at, TRY_CAST(e.key AS DATE) AS date, [
        (${finite_number})
        FOR text IN [
            e.value ->> format('1a. open ({})', market),
            e.value ->> format('2a. high ({})', market),
            e.value ->> format('3a. low ({})', market),
            e.value ->> format('4a. close ({})', market),
            e.value ->> '5. volume', e.value ->> '6. market cap (USD)']
    ] AS numbers
    FROM (SELECT * FROM series WHERE json_type(entries) = 'OBJECT') s, json_each(entries) e
    WHERE regexp_full_match(e.key, '\d{4}-\d\d-\d\d') AND e.key >= '0001'
)
SELECT raw_id, symbol, market, date::TIMESTAMP AS ts, numbers[1] AS open_price,
    numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
    numbers[5] AS volume, numbers[6] AS market_cap_usd, ingested_at
FROM typed
WHERE date IS NOT NULL AND list_count(numbers) = 6
