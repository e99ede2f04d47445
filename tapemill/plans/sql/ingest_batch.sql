SELECT c.*,
    CASE WHEN NOT success THEN concat_ws(
        ': ',
        coalesce(outcome, 'not_attempted'),
        'status ' || http_status,
        nullif(regexp_replace(d.error_text, 'apikey=[^&''"[:space:]]*', 'apikey=***', 'gi'), '')
    ) END AS error_text
FROM (${call_results}) c
LEFT JOIN (${deciding_attempts}) d USING (request_id, pos)
