-- The most recently ingested copy of each bar.
SELECT *, ts::DATE AS trade_date, (close_price::DECIMAL(24, 4) * 10000)::HUGEINT AS close_ticks
FROM staged_bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC, raw_id DESC) = 1
