WITH positions AS (
    SELECT c.request_id, c.pos, min(finished_at) AS answered_at
    FROM (${listed_symbols}) c
    LEFT JOIN (${classified_attempts}) a
        ON a.request_id = c.request_id AND a.pos = c.pos
        AND outcome = 'ok' AND attempt BETWEEN 1 AND 4
        AND finished_at BETWEEN submitted_at AND submitted_at + INTERVAL 120 SECOND
    GROUP BY ALL
)
SELECT request_id, count(*)::INT AS calls, count(answered_at)::INT AS answered,
    answered = calls AS on_time, CASE WHEN on_time THEN max(answered_at) END AS completed_at
FROM positions
GROUP BY request_id
