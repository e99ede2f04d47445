WITH checked AS (
    SELECT *,
        CASE
            WHEN coalesce(len(symbols), 0) = 0 THEN 'no_symbols'
            WHEN list_count(symbols) < len(symbols) THEN 'null_symbol'
            WHEN coalesce(data_type, '') NOT IN ('intraday', 'crypto', 'overview')
                THEN 'bad_data_type'
            WHEN bar_interval NOT IN ('1min', '5min', '15min', '30min', '60min')
                THEN 'bad_interval'
        END AS reject_reason
    FROM ingest_requests
)
SELECT request_id, reject_reason IS NULL AS is_valid, reject_reason,
    coalesce(bar_interval, '1min') AS bar_interval, coalesce(len(symbols), 0)::INT AS symbol_count
FROM checked
