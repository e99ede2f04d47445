SELECT * EXCLUDE (raw_id, requested_symbol, ingested_at), raw_id, ingested_at,
    min(ingested_at) OVER (PARTITION BY symbol) AS first_seen_at
FROM (${stage_company_overview})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingested_at DESC, raw_id DESC) = 1
