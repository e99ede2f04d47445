-- Per call, the lowest ok attempt of the first four, or else the highest.
SELECT *
FROM (${classified_attempts})
WHERE attempt BETWEEN 1 AND 4
QUALIFY attempt = coalesce(
    min(attempt) FILTER (outcome = 'ok') OVER (PARTITION BY request_id, pos),
    max(attempt) OVER (PARTITION BY request_id, pos)
)
