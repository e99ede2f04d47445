SELECT * FROM (${market_summary_latest})
