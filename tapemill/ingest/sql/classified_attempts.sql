-- Each attempt once, with its outcome.
SELECT DISTINCT *,
    CASE
        WHEN http_status IS NULL THEN 'transport_error'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
        WHEN list_contains(json_keys(body), 'Note') THEN 'throttled'
        ELSE 'ok'
    END AS outcome
FROM provider_responses
