WITH bars AS (${current_bars})
SELECT * FROM (
    WITH staged_bars AS (SELECT * EXCLUDE (trade_date) FROM bars)
    SELECT * FROM (${market_summary})
)
