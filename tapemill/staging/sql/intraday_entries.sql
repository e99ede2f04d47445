-- Every entry of every intraday series; ts is null if its key is no real time.
WITH series AS (
    SELECT *, TRY_CAST(raw_data AS JSON) -> ('Time Series (' || bar_interval || ')') AS entries
    FROM raw_intraday, unnest(['1min', '5min', '15min', '30min', '60min']) i(bar_interval)
)
SELECT s.id AS raw_id, bar_interval, symbol, ingested_at, e.key AS entry_key, e.value AS entry,
    CASE WHEN regexp_full_match(e.key, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND e.key >= '0001' THEN TRY_CAST(e.key AS TIMESTAMP) END AS ts
FROM (SELECT * FROM series WHERE json_type(entries) = 'OBJECT') s, json_each(entries) e
