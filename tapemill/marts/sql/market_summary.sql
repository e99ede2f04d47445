WITH sums AS (
    SELECT symbol, ts::DATE AS trade_date,
        first(open_price ORDER BY ts, ingested_at, raw_id) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        last(close_price ORDER BY ts, ingested_at, raw_id) AS close_price,
        sum(volume) AS traded,
        sum((close_price::DECIMAL(24, 4) * 10000)::HUGEINT * volume) AS turnover,
        count(*) AS record_count
    FROM staged_bars
    GROUP BY ALL
)
SELECT symbol, trade_date, open_price, high_price, low_price, close_price,
    traded::BIGINT AS total_volume, (${exact_vwap}) AS vwap, record_count
FROM sums
