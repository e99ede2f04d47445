SELECT request_id, pos, attempt, symbol, bronze_table, finished_at AS ingested_at
FROM (${deciding_attempts})
JOIN (
    VALUES ('intraday', 'raw_intraday'),
        ('crypto', 'raw_crypto_daily'),
        ('overview', 'raw_overview')
) routes(data_type, bronze_table) USING (data_type)
WHERE outcome = 'ok' AND length(symbol) <= 10
