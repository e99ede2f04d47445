-- Each element of each request's list, valid request or not.
SELECT * EXCLUDE (symbols), unnest(symbols) AS symbol,
    (generate_subscripts(symbols, 1) - 1)::INT AS pos
FROM ingest_requests
