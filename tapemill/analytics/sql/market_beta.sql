WITH pairs AS (
    SELECT *, median(r) OVER (PARTITION BY trade_date) AS market FROM (${log_returns})
)
SELECT symbol, count(*) AS return_count,
    CASE WHEN min(market) < max(market) THEN regr_slope(r, market) END AS beta,
    CASE WHEN min(market) < max(market) THEN regr_intercept(r, market) END AS alpha,
    CASE WHEN min(market) < max(market) AND min(r) < max(r) THEN corr(r, market) END AS correlation
FROM pairs
GROUP BY symbol
HAVING count(*) >= 20
