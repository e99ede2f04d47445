WITH marked AS (
    SELECT *, (name, exchange, sector, industry, eps) IS DISTINCT FROM
        lag((name, exchange, sector, industry, eps)) OVER (PARTITION BY symbol ORDER BY ingested_at)
        AS starts
    FROM (${counted_profiles})
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY ingested_at)::INT AS version
    FROM marked
)
SELECT symbol, version, name, exchange, sector, industry, eps, min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to,
    count(*) AS documents
FROM numbered
GROUP BY symbol, version, name, exchange, sector, industry, eps
