-- Every two symbols with at least 20 common returns on which neither is constant.
WITH returns AS (${log_returns})
SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, corr(a.r, b.r) AS correlation
FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
