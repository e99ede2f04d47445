WITH calls AS (${listed_symbols}), entries AS (
    SELECT * FROM (${intraday_entries}) WHERE bar_interval = '1min'
), cells(row_set, row_id, item, column_name, value) AS (
    SELECT 'calls', request_id, pos::VARCHAR, 'symbol', symbol FROM calls
    UNION ALL SELECT 'calls', request_id, pos::VARCHAR, 'data_type', data_type FROM calls
    UNION ALL SELECT 'bars', raw_id, entry_key, 'symbol', symbol FROM entries
    UNION ALL SELECT 'bars', raw_id, entry_key, 'ts', ts::VARCHAR FROM entries
)
SELECT row_set, row_id, item, column_name, if(value IS NULL, 'not_null', 'max_length') AS rule_name
FROM cells
WHERE value IS NULL OR (column_name = 'symbol' AND length(value) > 10)
