SELECT request_id, pos, attempt, symbol, data_type, outcome
FROM (${classified_attempts})
