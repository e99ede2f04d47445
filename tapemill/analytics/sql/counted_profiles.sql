-- Of a symbol's profiles with the same time, the one with the greatest id.
SELECT *, timezone('UTC', ingested_at) AS known_at
FROM (${stage_company_overview})
QUALIFY raw_id = max(raw_id) OVER (PARTITION BY symbol, ingested_at)
