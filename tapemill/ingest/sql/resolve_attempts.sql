SELECT d.request_id, d.pos, d.symbol, d.data_type, d.outcome, d.attempt AS attempts_used,
    count(*) FILTER (a.outcome = 'throttled') AS throttled_attempts,
    epoch_us(max(d.finished_at)) - epoch_us(min(a.requested_at)) AS elapsed_micros
FROM (${deciding_attempts}) d
JOIN (${classified_attempts}) a
    ON a.request_id = d.request_id AND a.pos = d.pos AND a.attempt BETWEEN 1 AND d.attempt
GROUP BY ALL
