WITH parts AS (
    SELECT *,
        json_extract(d, CASE data_type
            WHEN 'intraday' THEN '$."Time Series (1min)"'
            WHEN 'crypto' THEN '$."Time Series (Digital Currency Daily)"'
            ELSE '$.Symbol'
        END) AS expected,
        json_extract(d, CASE data_type
            WHEN 'intraday' THEN '$."Meta Data"."2. Symbol"'
            WHEN 'crypto' THEN '$."Meta Data"."2. Digital Currency Code"'
            ELSE '$.Symbol'
        END) AS named
    FROM (${bronze_documents})
)
SELECT table_name, id, symbol,
    CASE
        WHEN json_type(d) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN len(json_keys(d)) = 0 THEN 'empty'
        WHEN data_type = 'overview' AND json_type(expected) = 'VARCHAR' THEN 'usable'
        WHEN data_type <> 'overview' AND len(json_keys(expected)) > 0 THEN 'usable'
        WHEN expected IS NOT NULL THEN 'no_data'
        WHEN len([k FOR k IN json_keys(d) IF starts_with(k, 'Time Series')]) > 0 THEN 'other_series'
        ELSE 'message'
    END AS shape,
    CASE WHEN json_type(named) = 'VARCHAR' THEN named ->> '$' END AS document_symbol,
    document_symbol = symbol AS symbol_matches
FROM parts
