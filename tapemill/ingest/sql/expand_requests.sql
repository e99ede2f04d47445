SELECT request_id, pos, symbol, data_type,
    CASE data_type
        WHEN 'intraday' THEN 'TIME_SERIES_INTRADAY'
        WHEN 'crypto' THEN 'DIGITAL_CURRENCY_DAILY'
        WHEN 'overview' THEN 'OVERVIEW'
    END AS provider_function,
    CASE WHEN data_type = 'intraday' THEN coalesce(bar_interval, '1min') END AS bar_interval,
    CASE WHEN data_type = 'intraday' THEN 'compact' END AS output_size,
    CASE WHEN data_type = 'crypto' THEN 'USD' END AS market
FROM (${listed_symbols})
WHERE request_id IN (SELECT request_id FROM (${validate_requests}) WHERE is_valid)
