WITH newest AS (
    SELECT * FROM (${counted_profiles})
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY symbol)
)
SELECT symbol, sector, pe_ratio,
    rank() OVER (PARTITION BY sector ORDER BY pe_ratio)::INT AS pe_rank,
    count(*) OVER (PARTITION BY sector) AS sector_size,
    median(pe_ratio) OVER (PARTITION BY sector) AS sector_median,
    pe_ratio / sector_median AS relative_pe
FROM newest
WHERE sector IS NOT NULL AND pe_ratio > 0
