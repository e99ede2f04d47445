SELECT request_id, pos, attempt, data_type, symbol, http_status, sha256(body) AS body_sha256,
    requested_at
FROM provider_responses
WHERE (data_type = 'intraday' AND bar_interval = '1min')
    OR (data_type = 'crypto' AND market = 'USD')
    OR data_type = 'overview'
