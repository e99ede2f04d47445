WITH coins AS (SELECT * FROM (${current_coin_days}) WHERE market_cap_usd > 0 AND close_usd > 0)
SELECT c.symbol, c.trade_date, c.close_usd, c.market_cap_usd,
    c.market_cap_usd / sum(c.market_cap_usd) OVER (PARTITION BY c.trade_date) AS market_share,
    rank() OVER (PARTITION BY c.trade_date ORDER BY c.market_cap_usd DESC)::INT AS cap_rank,
    c.close_usd / eve.close_usd - 1 AS daily_return
FROM coins c
LEFT JOIN coins eve ON eve.symbol = c.symbol AND eve.trade_date = c.trade_date - 1
