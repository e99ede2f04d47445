WITH first_copies AS (
    SELECT raw_id FROM (${stage_intraday_intervals})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_interval, ts ORDER BY ingested_at, raw_id) = 1
), polls AS (
    SELECT symbol, ingested_at, (SELECT count(*) FROM first_copies WHERE raw_id = id) AS brought
    FROM raw_intraday
)
SELECT symbol, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date, count(*) AS polls,
    count(*) FILTER (brought > 0) AS fruitful_polls, sum(brought)::BIGINT AS new_bars,
    count(*) FILTER (brought = 0) / count(*) AS idle_share
FROM polls GROUP BY ALL
