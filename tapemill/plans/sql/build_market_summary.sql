WITH staged_bars AS (${stage_intraday_bars})
SELECT * FROM (${market_summary})
