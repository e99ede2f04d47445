-- The most recently ingested complete entry of each coin and date.
SELECT symbol, ts::DATE AS trade_date, open_usd, high_usd, low_usd, close_usd, volume,
    market_cap_usd, raw_id, ingested_at
FROM (${stage_crypto_daily})
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC, raw_id DESC) = 1
