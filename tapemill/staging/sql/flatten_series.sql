SELECT raw_id, symbol, entry_key, ts,
    (entry ->> '1. open') IS NOT NULL AS has_open_price,
    (entry ->> '2. high') IS NOT NULL AS has_high_price,
    (entry ->> '3. low') IS NOT NULL AS has_low_price,
    (entry ->> '4. close') IS NOT NULL AS has_close_price,
    (entry ->> '5. volume') IS NOT NULL AS has_volume
FROM (${intraday_entries})
WHERE bar_interval = '1min'
