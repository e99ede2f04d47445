WITH RECURSIVE links AS (
    SELECT symbol, peer FROM (${pair_correlations}) WHERE correlation >= 0.8
), reached(symbol, member) AS (
    SELECT symbol, symbol FROM (${log_returns}) GROUP BY symbol HAVING count(*) >= 20
    UNION
    SELECT reached.symbol, peer FROM reached JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS links
FROM reached
GROUP BY symbol
