-- The three bronze tables as one; "d" is the document, null if it is not JSON.
SELECT *, TRY_CAST(raw_data AS JSON) AS d
FROM (
    SELECT 'raw_intraday' AS table_name, 'intraday' AS data_type, * FROM raw_intraday
    UNION ALL SELECT 'raw_crypto_daily', 'crypto', * FROM raw_crypto_daily
    UNION ALL SELECT 'raw_overview', 'overview', * FROM raw_overview
)
