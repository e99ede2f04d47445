WITH series AS (
    SELECT *, TRY_CAST(raw_data AS JSON) -> 'Time Series (Digital Currency Daily)' AS entries
    FROM raw_crypto_daily
), texts AS (
    SELECT 'equity' AS asset_class, symbol, ts, ingested_at, raw_id,
        [entry ->> '4. close', entry ->> '5. volume'] AS figures
    FROM (${intraday_entries}) WHERE bar_interval = '1min'
    UNION ALL
    SELECT 'crypto', symbol, TRY_CAST(e.key AS DATE), ingested_at, s.id,
        [e.value ->> '4a. close (USD)', e.value ->> '5. volume']
    FROM (SELECT * FROM series WHERE json_type(entries) = 'OBJECT') s, json_each(entries) e
    WHERE regexp_full_match(e.key, '\d{4}-\d\d-\d\d') AND e.key >= '0001'
), counted AS (
    SELECT * FROM (SELECT *, [(${finite_number}) FOR text IN figures] AS numbers FROM texts)
    WHERE ts IS NOT NULL AND numbers[1] > 0 AND numbers[2] >= 0 AND list_max(numbers) < 1e18
    QUALIFY row_number() OVER (
        PARTITION BY asset_class, symbol, ts ORDER BY ingested_at DESC, raw_id DESC
    ) = 1
), days AS (
    SELECT asset_class, symbol, ts::DATE AS trade_date, arg_max(numbers[1], ts) AS close_price,
        sum(numbers[1] * numbers[2]) AS traded_value
    FROM counted GROUP BY ALL
)
SELECT days.*, name, sector
FROM days
LEFT JOIN (${stage_company_overview}) p ON asset_class = 'equity' AND p.symbol = days.symbol
    AND (p.ingested_at AT TIME ZONE 'UTC')::DATE <= trade_date
QUALIFY row_number() OVER (
    PARTITION BY asset_class, days.symbol, trade_date ORDER BY p.ingested_at DESC, p.raw_id DESC
) = 1
