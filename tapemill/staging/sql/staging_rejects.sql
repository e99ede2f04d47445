WITH entries AS (
    SELECT * FROM (${intraday_entries}) WHERE bar_interval = '1min'
), fields AS (
    SELECT raw_id, symbol, entry_key, field_name, entry ->> field_name AS text
    FROM entries, unnest(['1. open', '2. high', '3. low', '4. close', '5. volume']) f(field_name)
)
SELECT raw_id, symbol, entry_key, 'ts' AS field_name, 'bad_time' AS reason
FROM entries
WHERE ts IS NULL
UNION ALL
SELECT raw_id, symbol, entry_key, field_name,
    CASE
        WHEN (${numeric_text}) IS NULL THEN 'not_numeric'
        WHEN field_name = '5. volume'
            AND TRY_CAST(TRY_CAST(text AS DECIMAL(19, 0)) AS BIGINT) IS NULL THEN 'too_large'
        WHEN field_name <> '5. volume' AND TRY_CAST(text AS DECIMAL(18, 4)) IS NULL THEN 'too_large'
    END AS reason
FROM fields
WHERE text IS NOT NULL AND reason IS NOT NULL
