SELECT r.request_id, r.pos, r.attempt,
    epoch_us(r.requested_at) - epoch_us(p.finished_at) AS waited_micros,
    CASE r.attempt WHEN 2 THEN 2 WHEN 3 THEN 4 WHEN 4 THEN 8 END AS required_seconds,
    CASE
        WHEN r.attempt > 4 THEN 'over_limit'
        WHEN p.attempt IS NULL THEN 'unknown'
        WHEN waited_micros < required_seconds * 1000000 THEN 'too_soon'
        ELSE 'ok'
    END AS verdict
FROM (SELECT DISTINCT * FROM provider_responses WHERE attempt >= 2) r
LEFT JOIN (SELECT DISTINCT * FROM provider_responses) p
    ON p.request_id = r.request_id AND p.pos = r.pos AND p.attempt = r.attempt - 1
